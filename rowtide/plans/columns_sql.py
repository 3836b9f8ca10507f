"""Expected results of the column plans."""

from rowtide.plans.billing_sql import clock_text, date_text, floor_div, instant_text

NORMALIZE_TEMPORALS = f"""
SELECT id, {date_text("day_no")} AS day_no, {instant_text("stamp_ms")} AS stamp_ms,
       {instant_text("stamp_us // 1000")} AS stamp_us, {instant_text("stamp_ns // 1000000")} AS stamp_ns,
       {clock_text("time_us // 1000")} AS time_us, {clock_text("time_ns // 1000000")} AS time_ns, plain_seconds,
       [
           if(r IS NULL, NULL, {{'day_no': {date_text("r.day_no")}, 'stamp_ms': {instant_text("r.stamp_ms")}}})
           FOR r IN retries
       ] AS retries
FROM schedule_rows
"""

EPOCH_TEMPORALS = f"""
SELECT id, opened_on - DATE '1970-01-01' AS opened_on, {floor_div("epoch_us(seen_at)", 1000)} AS seen_at,
       ({floor_div("epoch_us(seen_at)", 1000)} % 86400000 + 86400000) % 86400000 AS seen_time,
       {floor_div("epoch_us(server_clock)", 1000)} AS server_clock,
       if(issuer IS NULL, NULL, {{'town': issuer.town, 'since_on': issuer.since_on - DATE '1970-01-01'}}) AS issuer
FROM wallet_rows
"""

FILL_DEFAULTS = """
SELECT id, holder, coalesce(tariff, 'basic') AS tariff, coalesce(grade, 1) AS grade, coalesce(enabled, true) AS enabled,
       coalesce(credit, 0) AS credit, rate, coalesce(opened_on, DATE '1970-01-01') AS opened_on,
       if(issuer IS NULL, NULL, {'town': coalesce(issuer.town, 'unknown'), 'since_on': issuer.since_on}) AS issuer
FROM wallet_rows WHERE id IS NOT NULL AND holder IS NOT NULL
"""
