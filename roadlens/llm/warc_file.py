"""WARC files whose records are compressed one by one with a dictionary of their own.

A file starts with a skippable frame that holds a Zstandard dictionary, built from its first records. Each record follows
as a frame of its own, so that it can be read alone: web pages are short and alike, and the dictionary gives each the
context that the others would have given it in one long frame. Readers that know the format need nothing but the file.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Marks the frame with the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112_640
# Bytes of records that the dictionary is built from, and the fewest records that are enough for one.
SAMPLE_BYTES = 4 << 20
FEWEST_SAMPLES = 16

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"


class Page(NamedTuple):
    """An archived page. A revisit has no payload of its own; its size and digest are those of the page it refers to."""

    page_id: int | None
    url: str | None
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = {"WARC-Type": kind, **headers, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with the payload, or a revisit that refers to the response with the same one."""
    own_id = PAGE_ID + ("" if page_id is None else str(page_id))
    headers = {
        "WARC-Record-ID": f"<{own_id}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else own_id,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        return _record("response", headers, http + payload)
    return _record("revisit", headers | {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE},
                   http)


class ArchiveWriter:
    """Writes records to ``file``; the first ones wait until there are enough of them for a dictionary."""

    def __init__(self, file: BinaryIO, date: str):
        self.file, self.compressor, self.records, self.size = file, None, 0, 0
        info = b"software: roadlens\r\nformat: WARC File Format 1.1\r\n"
        self.waiting = [_record("warcinfo", {"WARC-Record-ID": "<urn:warcinfo>", "WARC-Date": date,
                                             "Content-Type": "application/warc-fields"}, info)]
        self.waiting_bytes = 0

    def write(self, record: bytes) -> None:
        self.records += 1
        if self.compressor:
            self._put(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.waiting_bytes += len(record)
        if self.waiting_bytes >= SAMPLE_BYTES:
            self._start()

    def finish(self) -> None:
        """Write what still waits. The caller closes the file."""
        if not self.compressor:
            self._start()

    def _put(self, data: bytes) -> None:
        self.file.write(data)
        self.size += len(data)

    def _start(self) -> None:
        dictionary = None
        if len(self.waiting) >= FEWEST_SAMPLES:
            try:
                dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting, k=1024, d=8)
            except zstandard.ZstdError:
                # The records have too little in common; the file then does without.
                pass
        if dictionary:
            content = dictionary.as_bytes()
            self._put(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        for record in self.waiting:
            self._put(self.compressor.compress(record))
        self.waiting = []


def _records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, in lower case, and blocks of all records."""
    start = file.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        content = file.read(struct.unpack("<II", start)[1])
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    else:
        file.seek(0)
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        file, read_across_frames=True), 1 << 16)
    while line := plain.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        headers = {}
        while line := plain.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers["content-length"])
        block = plain.read(size)
        if len(block) < size or plain.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def _page_id(uri: str) -> int | None:
    number = uri.strip("<>").removeprefix(PAGE_ID)
    return int(number) if number else None


def read_pages(file: BinaryIO) -> Iterator[Page]:
    """All pages of an archive. A payload that doesn't fit its digest is an error."""
    for headers, block in _records(file):
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.lower().rpartition(b"content-length:")[2])
        page_id, digest = _page_id(headers["warc-record-id"]), headers["warc-payload-digest"].removeprefix("sha1:")
        revisit = headers["warc-type"] == "revisit"
        if not revisit and (len(payload) != size or payload_digest(payload) != digest):
            raise ValueError(f"the payload of page {page_id} does not fit its digest")
        url = headers["warc-target-uri"]
        yield Page(page_id, None if url.startswith(PAGE_ID) else url, None if revisit else payload, size, digest,
                   _page_id(headers["warc-refers-to"]) if revisit else None)
