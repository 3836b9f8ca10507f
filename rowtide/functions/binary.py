"""Lossless string and base64 encodings for decimal and binary values."""

from __future__ import annotations


def base64_text(binary: str) -> str:
    """Encode as standard padded base64, removing the line breaks that Spark inserts in long values."""
    return f"replace(base64({binary}), '\\r\\n', '')"


def decimal_text(decimal: str) -> str:
    """Format a decimal in plain notation at full scale. Outside ANSI mode, ``cast`` may use scientific notation."""
    return f"try_cast({decimal} AS string)"


def decimal_to_bytes(decimal: str) -> str:
    """Encode the unscaled value as minimal-length big-endian two's-complement bytes, for precision up to 38."""
    magnitude = f"cast(translate({decimal_text(decimal)}, '-.', '') AS decimal(38, 0))"
    # In two's complement, a negative value is ~(magnitude - 1).
    bits = f"({magnitude} - if({decimal} < 0, 1BD, 0BD))"
    high = f"hex({bits} div {2**64}BD)"
    low = f"lpad(conv(string({bits} % {2**64}BD), 10, 16), 16, '0')"
    # Strip leading zero bytes, keeping one if the top bit would otherwise be read as a sign bit.
    minimal_hex = (
        f"regexp_replace(lpad(concat({high}, {low}), 32, '0'), '^(?:00)+(?=[0-7])', '')"
    )
    hex_digits = f"if({decimal} < 0, 'FEDCBA9876543210', '0123456789ABCDEF')"
    return f"unhex(translate({minimal_hex}, '0123456789ABCDEF', {hex_digits}))"
