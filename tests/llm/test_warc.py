import gzip
import json
import zlib

import pytest
import zstandard
from pyspark.errors import PythonException

from rowtide.llm.derivatives import build_derivatives, digest, write_derivatives
from rowtide.llm.warc import format_head, parse_fields, read_warc, write_warc
from rowtide.llm.web_pages import decompress, parse_page
from tests.llm.corpora import collect_multiset, generate_text

# All pages, URLs and corrupt payloads in this file are synthetic test data.
PAGE = (
    '<!DOCTYPE html><html><head><meta charset="latin-1"><title>Caf\xe9 &amp; more</title><style>p{}</style>'
    '<script>var t="</p>";</script></head><body><!-- <p>no</p> --><h1>Top</h1>'
    "<p>a  <b>bo</b>ld\n1 < 2 &lt;x&gt;<br><A title='>' HREF=\"/n?a=1&amp;b\">n\xe9xt</a><img src=i.png>"
).encode("latin-1")
TEXT = "Top\na bold 1 < 2 <x>\nn\xe9xt"


def response(name, body, *http_headers, **fields):
    block = (
        None
        if body is None
        else "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    )
    defaults = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
    }
    return (
        format_head(
            (
                defaults
                | {key.replace("_", "-"): value for key, value in fields.items()}
            ).items()
        ),
        block,
    )


def make_records_df(spark, records):
    df = spark.createDataFrame(records, "head string, block binary").coalesce(2)
    return df.selectExpr("*", "1 AS kind", "2 AS warc_type")


def chunked(data):
    return b"".join(
        b"%x;ext\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (data[:20], data[20:], b"")
    )


def test_parse_page_extracts_visible_text_title_and_links():
    page = parse_page(PAGE.decode("latin-1"))
    assert (page.text, page.title, page.metas) == (
        TEXT,
        "Caf\xe9 & more",
        [{"charset": "latin-1"}],
    )
    assert page.links == [
        {"path": "A@/href", "url": "/n?a=1&b"},
        {"path": "IMG@/src", "url": "i.png"},
    ]


@pytest.mark.parametrize("opening", ["<!--", "<script>", "<a b='", "<a ", "<?"])
def test_unclosed_markup_is_parsed_in_one_pass(opening):
    assert parse_page("kept" + opening * 200_000).text == "kept"


def test_derivatives_reference_source_records_and_preserve_headers_and_digests(
    spark, tmp_path
):
    html_header = "Content-Type: text/html"
    source_fields = dict(
        WARC_Target_URI="http://a.example/",
        WARC_Payload_Digest=digest(PAGE),
        WARC_Block_Digest="md5:00",
    )
    records = [
        response(
            "page",
            PAGE,
            html_header,
            "Set-Cookie: a=1",
            "Set-Cookie: b=2;\r\n  folded",
            **source_fields,
        ),
        response(
            "packed",
            chunked(gzip.compress(PAGE)),
            html_header,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
        ),
        *[response("twice", "ü <b>".encode("utf-16"), "Content-Type: text/plain")] * 2,
        response("long", f"<p>{generate_text(1, 600_000)}".encode()),
        response("empty", b"", html_header),
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response(
            "cut", gzip.compress(PAGE)[:50], html_header, "Content-Encoding: gzip"
        ),
        response(
            "bomb", gzip.compress(bytes(10**6)), html_header, "Content-Encoding: gzip"
        ),
        response("null", None),
        response("request", b"", WARC_Type="request"),
        (None, b"no head"),
    ]
    write_derivatives(
        make_records_df(spark, records),
        path := str(tmp_path / "out"),
        max_inflated_bytes=10**5,
    )
    by_type = {"warcinfo": [], "metadata": [], "conversion": []}
    for row in read_warc(spark, path).collect():
        fields = dict(parse_fields(row.head))
        by_type[fields["WARC-Type"]].append(
            (fields.get("WARC-Refers-To", "")[10:-1], fields, row)
        )
    texts = sorted((name, row.block.decode()) for name, _, row in by_type["conversion"])
    expected_once = [
        ("empty", ""),
        ("long", generate_text(1, 600_000)),
        ("packed", TEXT),
        ("page", TEXT),
    ]
    assert texts == expected_once + [("twice", "ü <b>")] * 2
    assert len(by_type["metadata"]) == 10 and all(
        row.offset == 0 for *_, row in by_type["warcinfo"]
    )
    for warc_type, suffix in (
        ("metadata", ".warc.wat.gz"),
        ("conversion", ".warc.wet.gz"),
    ):
        for _, headers, row in by_type[warc_type]:
            assert row.file.endswith(suffix) and headers["WARC-Block-Digest"] == digest(
                row.block
            )

    envelopes = {
        name: json.loads(row.block)["Envelope"] for name, _, row in by_type["metadata"]
    }
    assert {
        name
        for name, envelope in envelopes.items()
        if "Problem" in envelope["Payload-Metadata"]
    } == {"cut", "bomb", "null"}
    assert envelopes["page"]["WARC-Header-Metadata"] == dict(
        parse_fields(records[0][0])
    )
    payload_metadata = envelopes["page"]["Payload-Metadata"]
    assert (
        payload_metadata["Payload-Digest-Verified"]
        and not payload_metadata["Block-Digest-Verified"]
    )
    assert payload_metadata["HTTP-Response-Metadata"]["Headers"]["Set-Cookie"] == [
        "a=1",
        "b=2; folded",
    ]
    wat_headers, wet_headers = (
        headers
        for name, headers, _ in by_type["metadata"] + by_type["conversion"]
        if name == "page"
    )
    assert (
        wat_headers["WARC-Concurrent-To"]
        == wet_headers["WARC-Record-ID"]
        != wat_headers["WARC-Record-ID"]
    )
    for headers in (wat_headers, wet_headers):
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            "http://a.example/",
            "2024-05-06T07:08:09Z",
        )
        assert (
            headers["WARC-Source-Block-Digest"],
            headers["WARC-Source-Payload-Digest"],
        ) == ("md5:00", digest(PAGE))


def test_records_round_trip_and_can_be_fetched_by_offset(spark, tmp_path):
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\n\r\n", bytes(range(256)) * 1000]
    records_df = make_records_df(
        spark, [("WARC/1.0\r\nContent-Length: 1", block) for block in blocks]
    )
    write_warc(records_df.coalesce(1), str(tmp_path / "a"))
    (file,) = (tmp_path / "a").glob("*.warc.gz")
    rows = read_warc(spark, str(file)).collect()[1:]
    assert [row.block for row in rows] == blocks
    for row in rows:
        assert (
            zlib.decompressobj(31)
            .decompress(file.read_bytes()[row.offset :])
            .endswith(row.block + b"\r\n\r\n")
        )

    uncompressed = gzip.decompress(file.read_bytes())
    for name, content in (
        ("plain.warc", uncompressed),
        ("one-member.warc.gz", gzip.compress(uncompressed)),
    ):
        (tmp_path / name).write_bytes(content)
        assert [
            row.block for row in read_warc(spark, str(tmp_path / name)).collect()[1:]
        ] == blocks
        (tmp_path / f"cut-{name}").write_bytes(content[:-99])
        with pytest.raises(PythonException, match="cut off"):
            read_warc(spark, str(tmp_path / f"cut-{name}")).collect()


def test_zstd_payloads_are_fully_decompressed_or_rejected():
    frames = [generate_text(seed, 3000).encode() for seed in (1, 2)]
    compressed = b"".join(map(zstandard.compress, frames))
    expected = b"".join(frames)
    assert decompress(compressed, "zstd", len(expected)) == expected
    with pytest.raises(ValueError, match="inflates to over"):
        decompress(compressed, "zstd", len(expected) - 1)
    for corrupted in (compressed[:-1], compressed + b"junk", PAGE):
        with pytest.raises(ValueError, match="damaged"):
            decompress(corrupted, "zstd", len(expected))


def test_gzip_payloads_are_fully_decompressed_or_rejected():
    parts = [generate_text(1, 20_000).encode(), b"", generate_text(2, 3000).encode()]
    members = list(map(gzip.compress, parts))
    expected = b"".join(parts)
    compressed = b"".join(members)
    for valid_payload in (compressed, b"\0\0\0".join(members), compressed + b"\r\n"):
        assert decompress(valid_payload, "gzip", len(expected)) == expected
    for stream in (
        zlib.compress(expected),
        zlib.compress(expected, wbits=-zlib.MAX_WBITS),
    ):
        assert decompress(stream, "deflate", len(expected)) == expected
    with pytest.raises(ValueError, match="inflates to over"):
        decompress(compressed, "gzip", len(expected) - 1)
    for corrupted in (
        compressed[:-1],
        compressed[: len(members[0]) + 1],
        compressed[:-8] + bytes(8),
    ):
        with pytest.raises(ValueError, match="damaged"):
            decompress(corrupted, "gzip", len(expected))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert not collect_multiset(build_derivatives(make_records_df(spark, [])))
    write_derivatives(make_records_df(spark, []), path := str(tmp_path / "none"))
    assert not collect_multiset(read_warc(spark, path))
