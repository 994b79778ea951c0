"""Reading members of ZIP archives in place: only the directory and the wanted bytes are read, nothing is unpacked."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow.fs import FileSystem, LocalFileSystem

# Signatures and layouts (little-endian) of the directory's end, of its 64-bit form and the pointer to that, of an
# entry, and of the header before a member.
END, END_LAYOUT = b"PK\x05\x06", "<4s4H2IH"
POINTER64, POINTER64_LAYOUT = b"PK\x06\x07", "<4sIQI"
END64, END64_LAYOUT = b"PK\x06\x06", "<4sQ2H2I4Q"
ENTRY, ENTRY_LAYOUT = b"PK\x01\x02", "<4s6H3I5H2I"
MEMBER, MEMBER_LAYOUT = b"PK\x03\x04", "<4s5H3I2H"

# The end record is within so many bytes of the file's end, as a comment of up to 65,535 bytes may follow it.
LONGEST_END = struct.calcsize(END_LAYOUT) + 0xFFFF

# Extra field with the 64-bit values of those that are all ones in the entry.
WIDE_FIELD, IS_WIDE = 1, 0xFFFFFFFF

STORED = 0
UTF8_NAME = 1 << 11


@dataclass
class Member:
    """A file in an archive: its ``size`` bytes begin at ``start`` in the archive, if they are stored as they are."""

    name: str
    method: int
    start: int
    size: int


def file_system(location: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    local = re.sub(r"^file:/+", "/", location)
    return FileSystem.from_uri(local) if "://" in local else (LocalFileSystem(), local)


def read_range(file, start: int, size: int) -> bytes:
    """``size`` bytes from ``start`` on; an error if the file ends before."""
    file.seek(start)
    data = file.read(size)
    if len(data) < size:
        raise ValueError(f"archive ends at {start + len(data)}, before {start + size}")
    return data


def directory_range(file, length: int) -> tuple[int, int]:
    """(start, size) of the central directory of an archive of ``length`` bytes."""
    tail_start = max(0, length - LONGEST_END)
    tail = read_range(file, tail_start, length - tail_start)
    at = tail.rfind(END)
    while at >= 0:  # a comment may hold the signature too; the true record's comment ends with the file
        if at + struct.calcsize(END_LAYOUT) <= len(tail):
            *_, size, start, comment = struct.unpack_from(END_LAYOUT, tail, at)
            if at + struct.calcsize(END_LAYOUT) + comment == len(tail):
                break
        at = tail.rfind(END, 0, at)
    if at < 0:
        raise ValueError("not a ZIP archive")
    pointer = tail_start + at - struct.calcsize(POINTER64_LAYOUT)
    if pointer >= 0:
        signature, _, end64, _ = struct.unpack(POINTER64_LAYOUT, read_range(file, pointer, struct.calcsize(POINTER64_LAYOUT)))
        if signature == POINTER64:
            signature, *_, size, start = struct.unpack(END64_LAYOUT, read_range(file, end64, struct.calcsize(END64_LAYOUT)))
            if signature != END64:
                raise ValueError("damaged ZIP64 directory")
    return start, size


def wide_values(extra: bytes, values: list[int]) -> list[int]:
    """``values`` (sizes and offset of an entry) with those that are all ones replaced by their 64-bit ones."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == WIDE_FIELD:
            wide = iter(struct.unpack_from(f"<{min(size, len(extra) - at - 4) // 8}Q", extra, at + 4))
            return [next(wide, v) if v == IS_WIDE else v for v in values]
        at += 4 + size
    return values


def members(file, length: int) -> Iterator[Member]:
    """The members of an archive of ``length`` bytes, from its directory."""
    start, size = directory_range(file, length)
    directory, at = read_range(file, start, size), 0
    fixed, before = struct.calcsize(ENTRY_LAYOUT), struct.calcsize(MEMBER_LAYOUT)
    while at < size:
        signature, _, _, flags, method, _, _, _, packed, plain, name, extra, comment, _, _, _, offset = struct.unpack_from(ENTRY_LAYOUT, directory, at)
        if signature != ENTRY:
            raise ValueError("damaged ZIP directory")
        called = directory[at + fixed : at + fixed + name].decode("utf-8" if flags & UTF8_NAME else "cp437")
        _, packed, offset = wide_values(directory[at + fixed + name : at + fixed + name + extra], [plain, packed, offset])
        signature, *_, own_name, own_extra = struct.unpack(MEMBER_LAYOUT, read_range(file, offset, before))
        if signature != MEMBER:
            raise ValueError(f"no member at {offset}")
        yield Member(called, method, offset + before + own_name + own_extra, packed)
        at += fixed + name + extra + comment
