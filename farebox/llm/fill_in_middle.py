"""Fill-in-the-middle examples: texts whose middle is moved to the end, for models that learn to fill gaps.

A text is cut twice between lines.  The parts are put in one of two orders, each behind a mark that names it:

* ``psm``: prefix, suffix, middle
* ``spm``: suffix, prefix, middle

Texts are first stored as seekable frames.  Finding the cuts takes the frames they fall in, and results and digests
stream the frames in their new order, so that no step holds more than a text's compressed frames besides one
that is open.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_frames import TextFrames
from farebox.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
_MARK = re.compile("|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
_FRAMES = "struct<contents:array<binary>,lines:array<long>,chars:array<long>,marked:boolean>"
_EXAMPLE = "struct<prefix_chars:long,middle_chars:long,output_sha256:string,restored_sha256:string,output:string>"


def store_frames(docs: DataFrame, text_col: str = "text", name: str = "frames") -> DataFrame:
    """Add column ``name``, the text as seekable frames, and whether it holds one of the marks.

    A NULL text counts as empty and has no frames.  A line is never cut, however long.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(_FRAMES)
    def store(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = zstandard.ZstdCompressor(level=1)
        for texts in batches:
            rows = [(TextFrames.of(t, packer), _MARK.search(t) is not None) for t in (x.as_py() for x in texts)]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([x.contents for x, _ in rows], pa.list_(pa.binary())),
                    pa.array([x.lines for x, _ in rows], pa.list_(pa.int64())),
                    pa.array([x.chars for x, _ in rows], pa.list_(pa.int64())),
                    pa.array([m for _, m in rows], pa.bool_()),
                ],
                names=["contents", "lines", "chars", "marked"],
            )

    return docs.withColumn(name, store(F.coalesce(F.col(text_col), F.lit(""))))


def draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def arranged(frames: TextFrames, first: int, second: int, form: str, unpacker: zstandard.ZstdDecompressor) -> Iterator[str]:
    """The example, piece by piece; ``first`` and ``second`` are the characters before each cut."""
    end = frames.chars[-1] if frames.chars else 0
    if form == PLAIN:
        yield from frames.read(0, end, unpacker)
        return
    parts = {PREFIX: (0, first), SUFFIX: (second, end), MIDDLE: (first, second)}
    for mark in (PREFIX, SUFFIX, MIDDLE) if form == PSM else (SUFFIX, PREFIX, MIDDLE):
        yield mark
        yield from frames.read(*parts[mark], unpacker)


def restored(pieces: Iterable[str], form: str) -> Iterator[str]:
    """The text that an example was made of, told from the example and its form alone.

    The suffix comes before the middle, so it is held back, compressed, until the middle has passed.
    """
    if form == PLAIN:
        yield from pieces
        return
    packer, unpacker = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
    held: dict[str, list[bytes]] = {PREFIX: [], SUFFIX: [], MIDDLE: []}
    mark, rest = "", ""
    for piece in [*pieces, None]:
        rest += piece or ""
        while found := _MARK.search(rest):
            if mark:
                held[mark].append(packer.compress(rest[: found.start()].encode()))
            mark, rest = found[0], rest[found.end() :]
        # The last characters may be the beginning of a mark.
        ready = len(rest) if piece is None else max(0, len(rest) - len(MIDDLE) + 1)
        held[mark].append(packer.compress(rest[:ready].encode()))
        rest = rest[ready:]
    for mark in (PREFIX, MIDDLE, SUFFIX):
        for part in held[mark]:
            yield unpacker.decompress(part).decode()


def _digest(pieces: Iterable[str]) -> str:
    total = hashlib.sha256()
    for piece in pieces:
        total.update(piece.encode())
    return total.hexdigest()


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 7,
    percent: int = 100,
    spm_percent: int = 50,
    with_output: bool = True,
) -> DataFrame:
    """Add ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars``, ``output_sha256``, ``restored_sha256`` and ``output``.

    ``percent`` of the documents are rearranged, ``spm_percent`` of these with the suffix first; the choice and the cuts
    depend on ``seed`` and the id, so that repeated ids are cut alike if their texts have like many lines.  NULL and
    empty texts, and those that hold a mark already, stay ``plain`` and have NULL ``prefix_chars`` and ``middle_chars``.
    ``restored_sha256`` is the digest of the text rebuilt from the example.  Without ``with_output`` only digests are
    made and ``output`` is NULL.  Columns of these names are replaced; a NULL id counts as an empty one.
    """
    @F.arrow_udf(_EXAMPLE)
    def make(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        unpacker = zstandard.ZstdDecompressor()
        for stored, forms, firsts, seconds in batches:
            columns = [stored.field(c).to_pylist() for c in ("contents", "lines", "chars")]
            rows = []
            for contents, lines, chars, form, first, second in zip(*columns, forms.to_pylist(), firsts.to_pylist(), seconds.to_pylist(), strict=True):
                frames = TextFrames(contents, lines, chars)
                first, second = (0, 0) if form == PLAIN else (frames.place(x, unpacker) for x in (first, second))
                example = frames, first, second, form, unpacker
                sizes = (None, None) if form == PLAIN else (first, second - first)
                output = "".join(arranged(*example)) if with_output else None
                rows.append((*sizes, _digest(arranged(*example)), _digest(restored(arranged(*example), form)), output))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            arrays = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.StructArray.from_arrays(arrays, names=["prefix_chars", "middle_chars", "output_sha256", "restored_sha256", "output"])

    one, two, chosen, order = draws(id_col, seed)
    n = F.coalesce(F.try_element_at("_frames.lines", F.lit(-1)), F.lit(0).cast("long"))
    plain = (n == 0) | F.col("_frames.marked") | (chosen % 100 >= percent)
    form = F.when(plain, PLAIN).when(order % 100 < spm_percent, SPM).otherwise(PSM)
    cuts = [one % (n + 1), two % (n + 1)]
    framed = store_frames(docs, text_col, "_frames").withColumns({"_n": n, "_form": form, "_first": F.least(*cuts), "_second": F.greatest(*cuts)})
    made = framed.withColumn("_made", make("_frames", "_form", "_first", "_second"))
    names = ("prefix_chars", "middle_chars", "output_sha256", "restored_sha256", "output")
    new = {"n_lines": F.col("_n"), "form": F.col("_form")} | {c: F.col(f"_made.{c}") for c in names}
    return made.withColumns(new).drop("_frames", "_n", "_form", "_first", "_second", "_made")
