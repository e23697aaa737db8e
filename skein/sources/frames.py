"""Finding the frames of a zstd file, so that several tasks can read parts of it.

A file is one or more frames, each of which unpacks without the others.  Every
frame is a header and a chain of blocks that begin with their length, so its
end is found from headers alone, without unpacking anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

#: First bytes of a frame with data, and of frames that readers skip (the last four bits are free).
DATA, SKIPPED = 0xFD2FB528, 0x184D2A50
LONGEST_HEADER = 18
#: Block type of one byte repeated; its length is that of the unpacked bytes.
REPEATED = 1


def _number(stream: BinaryIO, width: int) -> int:
    data = stream.read(width)
    if len(data) < width:
        raise EOFError
    return int.from_bytes(data, "little")


def _pass_frame(stream: BinaryIO) -> None:
    """Move ``stream`` from the start of a frame to its end."""
    import zstandard

    start = stream.tell()
    magic = _number(stream, 4)
    if magic & ~15 == SKIPPED:
        length = _number(stream, 4)
        stream.seek(length, 1)
        return
    if magic != DATA:
        raise EOFError  # not a frame: left to the reader of the last part, which fails on it
    stream.seek(start)
    header = stream.read(LONGEST_HEADER)
    stream.seek(start + zstandard.frame_header_size(header))
    last = False
    while not last:
        block = _number(stream, 3)
        last = block & 1
        stream.seek(1 if block >> 1 & 3 == REPEATED else block >> 3, 1)
    if zstandard.get_frame_parameters(header).has_checksum:
        stream.seek(4, 1)


def frame_starts(stream: BinaryIO) -> Iterator[int]:
    """Where the frames of ``stream`` begin.  What follows an incomplete frame counts as part of it."""
    size = stream.seek(0, 2)
    at = stream.seek(0)
    yield at
    try:
        while True:
            _pass_frame(stream)
            at = stream.tell()
            if at >= size:
                return
            yield at
    except EOFError:
        return


def parts(stream: BinaryIO, part_bytes: int) -> list[tuple[int, int]]:
    """``stream`` cut at frames into parts ``(start, end)`` of at most ``part_bytes`` bytes, or of one larger frame."""
    cuts, last = [0], 0
    for start in frame_starts(stream):
        if start - cuts[-1] > part_bytes and last > cuts[-1]:
            cuts.append(last)
        last = start
    size = stream.seek(0, 2)
    if size - cuts[-1] > part_bytes and last > cuts[-1]:
        cuts.append(last)
    return list(zip(cuts, [*cuts[1:], size]))
