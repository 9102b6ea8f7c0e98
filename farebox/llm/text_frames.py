"""Texts stored as compressed frames that can be read from any line.

A text is cut after whole lines into frames, each compressed on its own, and every frame knows how many lines
and characters end with it.  To read some lines, only the frames that hold them are decompressed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import zstandard

FRAME_CHARS = 1 << 15


@dataclass(frozen=True)
class TextFrames:
    """Compressed frames, and the lines and characters of the text up to the end of each."""

    contents: list[bytes]
    lines: list[int]
    chars: list[int]

    @classmethod
    def of(cls, text: str, packer: zstandard.ZstdCompressor) -> TextFrames:
        contents, lines, chars, at, count = [], [], [], 0, 0
        while at < len(text):
            end = text.find("\n", at + FRAME_CHARS) + 1 or len(text)
            part = text[at:end]
            count += part.count("\n") + (part[-1] != "\n")
            contents.append(packer.compress(part.encode()))
            lines.append(count)
            chars.append(end)
            at = end
        return cls(contents, lines, chars)

    def part(self, frame: int, unpacker: zstandard.ZstdDecompressor) -> str:
        return unpacker.decompress(self.contents[frame]).decode()

    def place(self, lines: int, unpacker: zstandard.ZstdDecompressor) -> int:
        """How many characters the first ``lines`` lines have.  Decompresses one frame at most."""
        if not lines:
            return 0
        frame = bisect_left(self.lines, lines)
        if self.lines[frame] == lines:
            return self.chars[frame]
        part, at = self.part(frame, unpacker), 0
        for _ in range(lines - (self.lines[frame - 1] if frame else 0)):
            at = part.index("\n", at) + 1
        return at + (self.chars[frame - 1] if frame else 0)

    def read(self, start: int, end: int, unpacker: zstandard.ZstdDecompressor) -> Iterator[str]:
        """The characters from ``start`` to ``end``, frame by frame."""
        frame = bisect_left(self.chars, start + 1)
        while start < end:
            first = self.chars[frame - 1] if frame else 0
            part = self.part(frame, unpacker)
            yield part[start - first : end - first]
            start, frame = self.chars[frame], frame + 1
