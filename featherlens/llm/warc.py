"""Web pages as WARC archives: writing them with revisit records for repeated payloads, and reading any archive back.

Records are found without reading an archive from its start. Every place that looks like a record start is a candidate,
and its header says where the next record must start. Magic bytes inside a payload make false candidates; only those
that the chain from the file's first byte reaches are records. The chain is followed by pointer jumping, which doubles
the distance covered in every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featherlens.llm.tables import read, text_key
from featherlens.session import stored, work_dir

END = "\r\n\r\n"
MAGIC = "WARC/1."
#: Payloads below so many bytes are stored again each time; a revisit record would save nothing.
LEAST_REVISITED = 100
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"


def page_records(pages: DataFrame) -> DataFrame:
    """page_id, url, html (null: empty), digest, refers_to: the page whose equal payload is stored, if not its own.

    Payloads are hashed where they are read. Only the hashes are shuffled to find equal ones, and the pages that repeat a
    payload are then joined to the table by their ids.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2(F.encode("html", "UTF-8"), 256))
    hashed = stored(rows.filter(F.octet_length("html") >= LEAST_REVISITED).select("page_id", "digest"), "page-digests")
    first = hashed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    repeats = stored(hashed.join(first, "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to")
                     .distinct(), "repeated-pages")
    return rows.join(repeats, ["page_id", "digest"], "left")


def write_warc(pages: DataFrame, path: str) -> None:
    """One record per page (page_id, url, html), as uncompressed archives in the folder `path`.

    Among pages with equal payloads of 100 bytes or more, the one with the least page_id is a response record and the
    others are revisit records that refer to it. A null page_id gives a record of its own without an id.
    """
    rows = page_records(pages)
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    name = lambda page_id: F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP + END), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"{MAGIC}1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Refers-To", name(F.col("refers_to"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _field(header: Column, name: str) -> Column:
    value = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(value != "", value)


def pieces_of(spark: SparkSession, path: str) -> DataFrame:
    """The archives under `path`, cut at everything that starts like a record: file, block, nth, value.

    `value` is the text from behind the magic bytes to the next candidate. Archives are read in splits.
    """
    return spark.read.option("lineSep", END + MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"), "value")


def headers_of(pieces: DataFrame) -> DataFrame:
    """What the chain needs of each piece: its size, and the length of the header and of the content it announces."""
    header = F.substring_index("value", END, 1)
    return pieces.select(
        "file", "block", "nth", (F.octet_length("value").cast("long") + len(END + MAGIC)).alias("size"),
        F.octet_length(header).alias("header"), (F.length(header) < F.length("value")).alias("ended"),
        _field(header, "Content-Length").try_cast("long").alias("content"),
        *[c for c in pieces.columns if c not in ("file", "block", "nth", "value")])


def candidates(headers: DataFrame) -> DataFrame:
    """Each candidate's offset and next: where its own header puts the next record. `headers` is a stored table."""
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (headers.groupBy("file", "block").agg(F.sum("size").alias("size"))
              .select("file", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base")))
    inside = Window.partitionBy("file", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    starts = (headers.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(blocks, ["file", "block"]).withColumn("at", F.col("base") + F.col("before")))
    # The first piece of a file starts with its magic bytes, the others start behind theirs.
    offset = F.when(F.col("at") == 0, 0).otherwise(F.col("at") - len(MAGIC))
    body = F.col("at") + F.col("header") + len(END)
    return stored(starts.select(
        "file", "block", "nth", offset.alias("offset"), F.when(F.col("ended"), body + F.col("content") + len(END))
        .alias("next")), "warc-candidates")


def reachable(found: DataFrame) -> DataFrame:
    """The candidates (file, offset, next, ...) that the chain from the first byte of their file reaches.

    Candidates that follow each other without a break form a segment, which has one way out; pointers jump between
    segments, so rounds grow with the logarithm of the number of breaks, not of records.
    """
    order = Window.partitionBy("file", "block").orderBy("offset")
    opens = F.lag("next").over(order).eqNullSafe(F.col("offset"))
    parts = stored(found.withColumn("opens", F.when(~opens, F.col("offset")))
                   .withColumn("segment", F.last("opens", ignorenulls=True).over(order)).drop("opens"), "warc-segments")
    ways = parts.groupBy("file", "segment").agg(F.max_by("next", "offset").alias("out"))
    entries = parts.select("file", F.col("offset").alias("out"), F.col("segment").alias("to"))
    jumps = stored(ways.join(entries, ["file", "out"]).select("file", "segment", "to", F.col("out").alias("entry")), "jumps")
    reached = parts.filter("offset = 0").select("file", "segment", F.col("offset").alias("entry"))
    while True:
        new = stored(reached.join(jumps, ["file", "segment"]).select("file", F.col("to").alias("segment"), jumps["entry"])
                     .join(reached, ["file", "segment"], "left_anti"), "reached")
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        then = jumps.select("file", F.col("segment").alias("to"), F.col("to").alias("far"), F.col("entry").alias("there"))
        jumps = stored(jumps.join(then, ["file", "to"]).select(
            "file", "segment", F.col("far").alias("to"), F.col("there").alias("entry")), "jumps")
    return parts.join(reached, ["file", "segment"]).filter("offset >= entry").drop("segment", "entry")


def _parsed(records: DataFrame) -> DataFrame:
    """Records (value: all text behind the magic bytes) with their fields and payload."""
    header = F.substring_index("value", END, 1)
    content = F.expr("substring(cast(value as binary), octet_length(header) + 5, try_cast(content_length as int))")
    http = F.octet_length(F.substring_index(F.col("content").cast("string"), END, 1))
    kept = [c for c in records.columns if c != "value"]
    return (records.select(*kept, "value", header.alias("header"))
            .withColumn("content_length", _field(F.col("header"), "Content-Length"))
            .select(*kept, "header", content.alias("content"))
            .select(*kept, _field(F.col("header"), "WARC-Type").alias("record_type"),
                    _field(F.col("header"), "WARC-Record-ID").alias("record_id"),
                    _field(F.col("header"), "WARC-Refers-To").alias("refers_to"),
                    _field(F.col("header"), "WARC-Target-URI").alias("url"),
                    F.substring(F.col("content"), http + 5, F.length("content")).alias("payload")))


def _owners(found: DataFrame) -> DataFrame:
    """Every candidate with `record`, the offset of the record that it is or lies in."""
    records = reachable(found).select("file", "nth", F.col("offset").alias("record"))
    upto = Window.partitionBy("file").orderBy("offset")
    return (found.join(records, ["file", "nth"], "left")
            .withColumn("record", F.last("record", ignorenulls=True).over(upto)).select("file", "nth", "offset", "record"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under `path`: file, offset, record_type, record_id, refers_to, url, payload.

    The payload is what follows the HTTP header of a record. Archives may be of any size and may be compressed (then
    each is read by one task). Magic bytes inside payloads do no harm.
    """
    pieces = stored(pieces_of(spark, path), "warc-pieces")
    owned = _owners(candidates(stored(headers_of(pieces), "warc-headers")))
    whole = (pieces.join(owned, ["file", "nth"]).groupBy("file", "record")
             .agg(F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("pieces"))
             .select("file", F.col("record").alias("offset"), F.array_join("pieces.value", END + MAGIC).alias("value")))
    return _parsed(whole)


def warc_index(spark: SparkSession, path: str) -> DataFrame:
    """The records under `path` with the size and SHA-256 of their payloads in place of the payloads.

    Payloads are hashed where they are read. Only records that magic bytes inside their payload have cut into pieces are
    put together again, from a second scan that looks for their pieces by content.
    """
    fields = ["record_type", "record_id", "refers_to"]
    own = _parsed(pieces_of(spark, path).withColumn("text", F.col("value")))
    pieces = own.select("file", "block", "nth", F.col("text").alias("value"), *fields,
                        F.length("payload").cast("long").alias("payload_bytes"),
                        F.sha2("payload", 256).alias("payload_digest"), text_key("text").alias("piece"))
    headers = stored(headers_of(pieces), "warc-headers")
    owned = stored(_owners(candidates(headers)), "warc-owners")
    cut = stored(owned.groupBy("file", "record").agg(F.count("*").alias("n")).filter("n > 1").select("file", "record"), "cut")
    measured = ["file", "offset", *fields, "payload_bytes", "payload_digest"]
    alone = (headers.join(owned.filter("offset = record"), ["file", "nth"])
             .join(cut, ["file", "record"], "left_anti").select(*measured))
    parts = stored(owned.join(cut, ["file", "record"]).join(headers.select("file", "nth", "piece"), ["file", "nth"]),
                   "cut-records")
    texts = (pieces_of(spark, path).select(text_key("value").alias("piece"), "value")
             .join(parts.select("piece").distinct(), "piece", "left_semi").dropDuplicates(["piece"]))
    whole = (parts.join(texts, "piece").groupBy("file", "record")
             .agg(F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("pieces"))
             .select("file", F.col("record").alias("offset"), F.array_join("pieces.value", END + MAGIC).alias("value")))
    return alone.unionByName(_parsed(whole).select(
        "file", "offset", *fields, F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list them from the archives read back.

    One row per page: page_id, payload_bytes, payload_digest (SHA-256), record_type and refers_to (the page whose stored
    payload a revisit record stands for). Size and digest of a revisit are those of the payload it refers to.
    """
    path = f"{work_dir(spark, 'warc')}/archives"
    write_warc(read(spark, base_dir, "pages"), path)
    number = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    records = stored(warc_index(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to")), "records")
    revisits = records.filter("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    originals = records.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (records.filter("record_type = 'response'").select(columns)
            .unionByName(revisits.join(originals, "refers_to").select(columns)))
