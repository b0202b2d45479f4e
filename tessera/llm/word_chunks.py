"""Encode texts chunk by chunk, each distinct chunk once.

Byte-level tokenizers never join characters across a single space that stands
between two other characters: the space opens the next word.  A text can be cut
there, and the encodings of its chunks, one after the other, are its encoding.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _clean(chunk: str) -> bool:
    return bool(chunk) and not chunk[0].isspace() and not chunk[-1].isspace()


class ChunkCache:
    """Encodings of chunks seen so far; emptied when it holds ``size`` of them, so memory stays bounded."""

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]], size: int = 1_500_000) -> None:
        self._encode_chunks, self._size = encode_chunks, size
        self._first: dict[str, bytes] = {}
        self._inner: dict[str, bytes] = {}  # by the chunk without the space before it

    def clear(self) -> None:
        self._inner.clear()
        self._first.clear()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self._inner) + len(self._first) > self._size:
            self.clear()
        out: list[bytes] = []
        open_texts: list[tuple[int, list[str]]] = []
        new_first: set[str] = set()
        new_inner: set[str] = set()
        for text in texts:
            if not text:
                out.append(b"")
                continue
            chunks = text.split(" ")
            parts = list(map(self._inner.get, chunks))
            parts[0] = self._first.get(chunks[0])
            if None not in parts:
                out.append(b"".join(parts))
                continue
            unknown = {c for c, part in zip(chunks, parts, strict=True) if part is None}
            if all(map(_clean, unknown)):
                if parts[0] is None:
                    new_first.add(chunks[0])
                new_inner.update(c for c, part in zip(chunks[1:], parts[1:], strict=True) if part is None)
                open_texts.append((len(out), chunks))
                out.append(b"")
            else:  # runs of white space: cut only where a space stands alone
                first, *rest = _LONE_SPACE.split(text)
                distinct = list(dict.fromkeys([first, *(f" {c}" for c in rest)]))
                known = dict(zip(distinct, self._encode_chunks(distinct), strict=True))
                out.append(known[first] + b"".join([known[f" {c}"] for c in rest]))
        for new, store, space in ((new_first, self._first, ""), (new_inner, self._inner, " ")):
            chunks = list(new)
            if chunks:
                store.update(zip(chunks, self._encode_chunks([space + c for c in chunks]), strict=True))
        for at, chunks in open_texts:
            out[at] = self._first[chunks[0]] + b"".join([self._inner[c] for c in chunks[1:]])
        return out
