"""Web archives with a two-level capture index.

Pages are written as WARC records.  The index lists every capture by its URL
key, host reversed, in sorted and compressed blocks; a sparse directory holds
each block's first and last key.  A look-up searches the directory, then the
block, and reads only the record's byte range.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table
from tessera.session import new_output_path

ARCHIVE_BYTES = 8 << 20
MIN_REVISIT_BYTES = 1000
BLOCK_LINES = 3000

_BREAK = "\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ENTRY = "key string, file string, offset long, length long"


def url_key(url: str) -> str:
    """Sortable key of a URL: its host's labels reversed, then path and query, in lower case."""
    try:
        parts = urlsplit(url if "//" in url else "//" + url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return ")" + url.lower()
    labels = host.removeprefix("www.").split(".")
    port = f":{port}" if port and port not in (80, 443) else ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(labels))}{port}){parts.path or '/'}{query}".lower()


def _packed(text: Column) -> Column:
    return F.arrow_udf(lambda texts: pa.array([zlib.compress(t.as_buffer()) for t in texts], pa.binary()), "binary")(text)


def _unpacked(packed: Column) -> Column:
    """The packed text; empty for null."""
    return F.arrow_udf(lambda values: pa.array([zlib.decompress(v.as_buffer()).decode() if v.is_valid else "" for v in values],
                                               pa.string()), "string")(packed)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per page to files of about ``archive_bytes`` in the new folder ``folder``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the
    one with the largest id is a response and the others are revisits that
    name it; should several share that id, all of them are responses.  Nulls
    are written as empty; blanks and controls in URLs become ``%20``.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), html.alias("html"),
                        F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    # Marks are found without the payloads.  Payloads then move once, packed, by digest and id: the copies of one
    # page spread over all archives.
    mark = F.concat("digest", F.coalesce(F.col("id").cast("string"), F.lit("")))
    large = rows.where(F.col("bytes") >= MIN_REVISIT_BYTES).select("id", "digest")
    first = large.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    revisits = large.join(first, "digest").where(~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull()).select(
        mark.alias("mark"), "first").distinct()
    total = rows.agg(F.sum(F.col("bytes") + 600)).first()[0] or 0
    packed = rows.select("id", "url", "bytes", mark.alias("mark"), _packed(F.col("html")).alias("packed"))
    rows = packed.repartition(int(total // archive_bytes) + 1, "mark").join(revisits, "mark", "left").withColumn(
        "digest", F.substring("mark", 1, 40)).withColumn("revisit", F.col("first").isNotNull()).withColumn(
        "html", _unpacked(F.when(~F.col("revisit"), F.col("packed"))))
    block = F.when(F.col("revisit"), F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), F.col("html")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK))
    record = F.concat(
        F.lit("WARC/1.1" + _BREAK),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(F.col("revisit"), line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))
               ).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(_BREAK), block)
    rows.select(record.alias("value")).write.option("lineSep", _BREAK * 2).text(folder)


def _headers(data: bytes, at: int) -> tuple[dict[str, str], int]:
    """Headers of the record at ``at``, and where its block starts."""
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode("utf-8", "replace").split(_BREAK)[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            data, at, out = content.as_buffer().to_pybytes(), 0, []
            while at < len(data):
                headers, block = _headers(data, at)
                end = block + int(headers["Content-Length"])
                out.append((url_key(headers["WARC-Target-URI"]), path.as_py(), at, end - at))
                at = end + 4
            columns = list(zip(*out)) or [()] * 4
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "file", "offset", "length"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines: list[str] = []
    keys: list[str] = []

    def block():
        row = [keys[0], keys[-1], zlib.compress("\n".join(lines).encode())]
        lines.clear(), keys.clear()
        return pa.RecordBatch.from_arrays([pa.array([row[0]]), pa.array([row[1]]), pa.array([row[2]], pa.binary())],
                                          ["first_key", "last_key", "lines"])

    for batch in batches:
        for key, file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            keys.append(key)
            lines.append(f"{key} {offset} {length} {file}")
            if len(lines) == BLOCK_LINES:
                yield block()
    if lines:
        yield block()


def _archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")


def build_index(spark: SparkSession, archives: str, folder: str) -> None:
    """Write the capture index of all archives in ``archives`` to the new folder ``folder``.

    ``blocks`` holds the sorted, compressed lines; ``directory`` the first and
    last key of each block.
    """
    found = _archive_files(spark, archives).mapInArrow(_captures, _ENTRY)
    packed = found.orderBy("key", "file", "offset").mapInArrow(_pack, "first_key string, last_key string, lines binary")
    packed.write.parquet(f"{folder}/blocks")
    spark.read.parquet(f"{folder}/blocks").select("first_key", "last_key").write.parquet(f"{folder}/directory")


def _unpack(lines: Column, key: Column | None = None) -> Column:
    """Index entries of a block; with a key, only those a binary search finds."""
    kind = pa.list_(pa.struct([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    @F.arrow_udf("array<struct<file string, offset long, length long>>")
    def entries(blocks: pa.Array, keys: pa.Array) -> pa.Array:
        out = []
        for b, k in zip(blocks, keys):
            rows = zlib.decompress(b.as_py()).decode().split("\n")
            if k.is_valid:
                name = lambda row: row.split(" ", 1)[0]
                rows = rows[bisect.bisect_left(rows, k.as_py(), key=name):bisect.bisect_right(rows, k.as_py(), key=name)]
            parts = (row.split(" ", 3) for row in rows)
            out.append([{"file": file, "offset": int(offset), "length": int(length)} for _, offset, length, file in parts])
        return pa.array(out, kind)

    return entries(lines, F.lit(None).cast("string") if key is None else key)


def _read(contents: Column, ranges: Column) -> Column:
    """Records at byte ranges of a file, with the digest and length of their whole payload."""
    record = pa.struct([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    number = lambda name: int(name[len("<urn:page:"):-1]) if len(name) > len("<urn:page:>") else None

    @F.arrow_udf("array<struct<page_id long, url string, record_type string, refers_to long, payload_bytes long,"
                 " payload_digest string, payload binary>>")
    def records(files: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for content, places in zip(files, wanted):
            data, found = memoryview(content.as_buffer()), []
            for place in places.as_py():
                raw = bytes(data[place["offset"]:place["offset"] + place["length"]])
                headers, block = _headers(raw, 0)
                payload = raw[raw.index(b"\r\n\r\n", block) + 4:]
                revisit = headers["WARC-Type"] == "revisit"
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
                found.append({"page_id": number(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"],
                              "record_type": headers["WARC-Type"], "refers_to": number(headers.get("WARC-Refers-To", "")),
                              "payload_bytes": int(headers["WARC-Payload-Length"]) if revisit else len(payload),
                              "payload_digest": digest, "payload": None if revisit else payload})
            out.append(found)
        return pa.array(out, pa.list_(record))

    return records(contents, ranges)


def read_captures(spark: SparkSession, archives: str, index: str, urls: DataFrame | None = None) -> DataFrame:
    """Records found through the index: all of them, or those of the URLs in the first column of ``urls``.

    A URL is looked up by its key, so captures that differ in scheme, case or
    a leading ``www.`` are found together.  Unknown URLs give no rows.  A
    revisit has no payload of its own, but its length and digest are those of
    the full payload.
    """
    blocks = spark.read.parquet(f"{index}/blocks")
    if urls is None:
        entries = blocks.select(F.explode(_unpack(F.col("lines"))).alias("e"))
    else:
        key = F.arrow_udf(lambda column: pa.array([url_key(re.sub(r"[\x00-\x20\x7F]", "%20", u or "")) for u in column.to_pylist()], pa.string()), "string")
        keys = urls.select(key(F.col(urls.columns[0])).alias("key")).distinct()
        near = spark.read.parquet(f"{index}/directory").distinct()
        held = keys.join(near, F.col("key").between(F.col("first_key"), F.col("last_key")))
        entries = held.join(blocks, ["first_key", "last_key"]).select(F.explode(_unpack(F.col("lines"), F.col("key"))).alias("e")).distinct()
    wanted = entries.select("e.*").groupBy(F.col("file").alias("path")).agg(
        F.collect_list(F.struct("offset", "length")).alias("ranges"))
    files = _archive_files(spark, archives)
    return files.join(wanted, "path").select(F.explode(_read(F.col("content"), F.col("ranges"))).alias("r")).select("r.*")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the archives, and return every capture as read back through the index."""
    folder = new_output_path(spark, "archives")
    write_archives(read_text_table(spark, data_dir, "pages"), f"{folder}/warc")
    build_index(spark, f"{folder}/warc", f"{folder}/index")
    return read_captures(spark, f"{folder}/warc", f"{folder}/index").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
