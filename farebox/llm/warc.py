"""Web archives: writing pages as WARC files and reading such files record by record.

Every record is a gzip member of its own.  The reader goes through a file in order: it inflates one
member at a time in small steps, frames the record by its content length and verifies the payload's
digest, so that its memory depends neither on the archive nor on the size of a record.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import cut_lineage, ship_package

STEP = 1 << 18
LINE = b"\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "archive string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, digest_ok boolean"
)


def digest_text(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    uri = "".join(c for c in uri or "" if c.isprintable())
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest_text(hashlib.sha1(payload).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{refers_to}>"}
    text = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + text.encode() + LINE + block + LINE + LINE) + pack.flush()


class Member:
    """The content of one gzip member, inflated as it is asked for."""

    def __init__(self, stream, rest: bytes):
        self.stream, self.inflater, self.rest = stream, zlib.decompressobj(31), rest
        self.ready, self.used, self.head_bytes = b"", 0, 0

    def more(self) -> bool:
        """Inflate another step; False at the member's end."""
        if self.inflater.eof:
            return False
        if not self.rest:
            self.rest = self.stream.read(STEP)
            if not self.rest:
                raise ValueError("the archive ends inside a record")
        before = len(self.rest)
        self.ready += self.inflater.decompress(self.rest, STEP)
        self.rest = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
        self.used += before - len(self.rest)
        return True

    def head(self) -> dict[str, str]:
        """The fields up to the next empty line, by lower-case name; the first line has no name."""
        while (end := self.ready.find(LINE + LINE)) < 0:
            if not self.more():
                raise ValueError("a record's head has no end")
        lines, self.ready = self.ready[:end].decode("utf-8", "replace").split("\r\n"), self.ready[end + 4 :]
        self.head_bytes = end + 4
        return {"": lines[0]} | {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in steps."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its content length")
            part, self.ready = self.ready[:size], self.ready[size:]
            size -= len(part)
            yield part

    def close(self) -> bytes:
        """Read the two line ends after the block; returns what follows the member in the file."""
        while self.more():
            pass
        if self.ready != LINE + LINE:
            raise ValueError("a record doesn't end at its content length")
        return self.rest


def read_records(stream) -> Iterator[dict]:
    """The records of an open archive, in order; ``ValueError`` where it is damaged."""
    rest, offset = stream.read(STEP), 0
    while rest:
        member = Member(stream, rest)
        head = member.head()
        if not head[""].startswith("WARC/") or not head.get("content-length", "").isdigit():
            raise ValueError(f"no WARC record at byte {offset}")
        left = int(head["content-length"])
        record = {"offset": offset, "record_type": head.get("warc-type"), "target_uri": head.get("warc-target-uri") or None}
        record |= {k: head[f].strip("<>") if f in head else None for k, f in (("record_id", "warc-record-id"), ("refers_to", "warc-refers-to"))}
        told, http = head.get("warc-payload-digest", "").removeprefix("sha1:") or None, {}
        if head.get("content-type", "").startswith("application/http") and left:
            http = member.head()
            left -= member.head_bytes
        digest, size = hashlib.sha1(), 0
        for part in member.take(left):
            digest.update(part)
            size += len(part)
        found = digest_text(digest.digest())
        revisit = record["record_type"] == "revisit"
        yield record | {
            "payload_bytes": int(http.get("content-length", size)) if revisit else size,
            "payload_digest": told if revisit else found,
            "digest_ok": None if revisit or told is None else told == found,
        }
        rest = member.close() or stream.read(STEP)
        offset += member.used


def _open_folder(folder: str):
    """The file system and path of a folder, which every executor must reach."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per page below ``folder``; returns ``archive, records``, a row per file.

    Of pages with equal payloads the one with the smallest id is a response and the others are
    revisits that refer to it; payloads under ``least_revisit_bytes`` are always responses.  A NULL
    payload is empty.  Rows that repeat the smallest id are all responses, and a page without
    an id is only one if no page with an id has its payload.  An empty table writes no records.

    ``folder`` must be reachable from all executors.  Each attempt of a task writes a file of its own and
    only finished ones are in the result, so a lost executor leaves at most a file that nobody reads.
    """
    ship_package(pages.sparkSession)
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).cast("string").alias("id"),
        F.col(id_col).alias("order"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    firsts = rows.groupBy("digest").agg(F.min("order").alias("first"))
    revisit = (F.octet_length("payload") >= least_revisit_bytes) & ~F.col("order").eqNullSafe(F.col("first"))
    records = rows.join(firsts, "digest").select("id", "url", "payload", F.when(revisit, F.col("first").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        files, path = _open_folder(folder)
        name = f"pages-{context.partitionId():06d}-{context.taskAttemptId()}.warc.gz"
        files.create_dir(path, recursive=True)
        count = 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    other = None if pd.isna(row.refers_to) else f"urn:page:{row.refers_to}"
                    out.write(record_bytes(f"urn:page:{'' if pd.isna(row.id) else row.id}", row.url, row.payload, other, stamp))
                    count += 1
        yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [count]})

    return cut_lineage(records.mapInPandas(write, "archive string, records long"))


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """One row per record of the files named in ``archives(archive)``; each file is read by one task.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, for revisits as their heads tell.
    ``digest_ok`` says whether a payload has the digest in its head, NULL where there is none to compare.
    A damaged archive fails the job and names the file.
    """
    ship_package(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                files, path = _open_folder(archive)
                found = []
                with files.open_input_stream(path, compression=None) as stream:
                    try:
                        for record in read_records(stream):
                            found.append({"archive": archive} | record)
                            if len(found) == 5000:
                                yield pd.DataFrame(found)
                                found = []
                    except (ValueError, zlib.error) as e:
                        raise ValueError(f"{archive} is damaged: {e}") from e
                if found:
                    yield pd.DataFrame(found)

    return archives.select("archive").mapInPandas(read, RECORDS)
