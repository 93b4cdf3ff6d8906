import hashlib

from featherlens.llm.warc import archived_pages, page_records, read_warc, write_warc


def test_round_trip_with_magic_bytes_inside_payloads(spark, tmp_path):
    # A made-up page that holds a whole WARC record, and lines that only look like one.
    trap = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\nWARC/1."
    pages = [(k, f"http://a/{k}", html) for k, html in enumerate(
        [trap, "plain", "", None, "é" * 80, "é" * 80, "long " * 5000, trap + "\r\n\r\n", "é" * 80, "plain", "\r\n\r\n"])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    write_warc(df, str(tmp_path / "warc"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # records span several splits
    try:
        rows = {int(r.record_id[10:-1]): r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == len(pages)
    for k, url, html in pages:
        if k in (5, 8):
            assert (rows[k].record_type, rows[k].refers_to, bytes(rows[k].payload)) == ("revisit", "<urn:page:4>", b"")
        else:
            assert (rows[k].record_type, bytes(rows[k].payload)) == ("response", (html or "").encode())
        assert rows[k].url == url


def test_digests_of_records(spark):
    (row,) = page_records(spark.createDataFrame([(1, None, "é")], "page_id long, url string, html string")).collect()
    assert row.digest == hashlib.sha256("é".encode()).hexdigest() and row.refers_to is None


def plain_records(pages):
    """What archives of the pages must hold, found row by row."""
    first = {}
    for page_id, _, html in pages:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    out = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        repeats = page_id is not None and first.get(html, page_id) != page_id
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if repeats else "response",
                    first[html] if repeats else None))
    return sorted(out, key=str)


def test_index_of_archived_pages(spark, tmp_path):
    """Made-up pages, some with records inside them."""
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(k, f"http://x/{k}", html) for k, html in enumerate(
        ["é" * 60, "é" * 60, "short", "short", None, "", "a\r\n\r\n" + inner * 3, inner.replace(": 3", ": 99999999999999999999"), "b\r\n\r\nWARC/1.", "long " * 50_000,
         "c" * 120 + "\r\n\r\n" + inner, "c" * 120 + "\r\n\r\n" + inner, "\r\n\r\n" * 40])]
    spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, digest string").repartition(
        3).write.parquet(str(tmp_path / "pages.parquet"))
    got = archived_pages(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == plain_records(pages)


def test_index_of_a_full_table(spark, sf0001):
    pages = [tuple(r) for r in spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, archived_pages(spark, sf0001).collect()), key=str) == plain_records(pages)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0
