"""Secrets in plain text and below nested encodings."""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex")
#: Bytes of a compressed layer that are scanned at once; larger ones are counted, and read in blocks
#: that overlap by a quarter.
MOST_LAYER_BYTES = 64 << 20
#: Bytes that are unpacked at once, and compressions within each other that are unpacked in one go.
STEP_BYTES, NESTED = 1 << 16, 50


def _either_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


_NAMES = ("password", "passwd", "secret", "token", "api_?key")
_ASSIGN = re.compile(f"(?:{'|'.join(map(_either_case, _NAMES))})"
                     r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_NAME_PARTS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_DIVIDER = re.compile(r"[/_-]")
#: A line break between base64 words, also one that is written as an escape.
_BREAK = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t]*")
_LINES = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{16,}}(?:{_BREAK.pattern}[A-Za-z0-9+/_-]+)+={{0,2}}")

Span = tuple[int, int, int]  # start, end, place of the kind in KINDS


class Layer(NamedTuple):
    """A decoded text, where a part of it comes from in the original one, and whether lines were joined for it."""

    text: str
    origin: Callable[[int, int], tuple[int, int]]
    joined: bool = False


def find_plain(text: str) -> list[Span]:
    """Secrets that stand in ``text`` as they are: start, end and kind."""
    found: list[Span] = []
    lower = text.lower()
    if any(part in lower for part in _NAME_PARTS):
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(*m.span(), 2) for m in _HEX.finditer(text)]


def _decompressor(data: bytes):
    """A decompressor for what ``data`` starts with; None if that isn't compressed."""
    if data[:2] == b"\x1f\x8b":
        return zlib.decompressobj(31)
    if data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2], "big") % 31 == 0:
        return zlib.decompressobj()
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if data[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    return None


def _member(engine, parts: Iterator[bytes], rest: list[bytes]) -> Iterator[bytes]:
    """What the first compressed member in ``parts`` holds; ``rest`` gets the bytes read beyond it.
    From the part on in which it is damaged, the bytes are returned as they are."""
    for part in parts:
        try:
            out = engine.decompress(part, STEP_BYTES)
            while out:
                yield out
                out = b"" if engine.eof else engine.decompress(getattr(engine, "unconsumed_tail", b""), STEP_BYTES)
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            yield part
            yield from parts
            return
        if engine.eof:
            rest.append(engine.unused_data)
            return


def _unpacked(parts: Iterator[bytes], above: tuple[bytes, ...] = ()) -> Iterator[bytes]:
    """The bytes in ``parts``, with all compressed members unpacked as often as they are compressed.

    ``above`` has the beginnings of the members around, so that one that holds itself ends.
    """
    held, between = b"", b""
    while True:
        while len(held) < 6 and (part := next(parts, b"")):
            held = (held + part).lstrip(b"\0") if between else held + part
        if not held:
            return
        engine = _decompressor(held)
        if engine is None or held in above or len(above) == NESTED:
            yield between + held
            yield from parts
            return
        rest: list[bytes] = []
        yield from _unpacked(_member(engine, chain([held], parts), rest), (*above, held))
        # Zeros may fill the space between members; other bytes after them are no part of their text.
        held, between = b"".join(rest).lstrip(b"\0"), b"\n"


def _texts(data: bytes, most: int, large: list) -> Iterator[str]:
    """``data`` as text, unpacked as often as it is compressed; in blocks if that is over ``most`` bytes.

    Bytes that aren't UTF-8 are replaced: secrets are ASCII and may stand between them.
    """
    seen = set()
    while _decompressor(data) and data not in seen:
        seen.add(data)
        block, limit, whole = bytearray(), max(most, len(data)), True
        for part in _unpacked(data[k:k + STEP_BYTES] for k in range(0, len(data), STEP_BYTES)):
            block += part
            if len(block) > limit:
                if whole:
                    large.append(1)
                whole = False
                yield block.decode(errors="replace")
                del block[:-(limit // 4)]
        data = bytes(block)
        if not whole:
            break
    yield data.decode(errors="replace")


def _replaced(layer: Layer, pattern: re.Pattern, decode: Callable[[re.Match], str]) -> Layer | None:
    """The layer with each match decoded in place; None if there is none."""
    parts, news, olds, done, length = [], [0], [0], 0, 0
    for m in pattern.finditer(layer.text):
        text = decode(m)
        parts += [layer.text[done:m.start()], text]
        length += m.start() - done
        # A decoded match, and the plain text after it, start here and there.
        news += [length, length + len(text)]
        olds += [m.start(), m.end()]
        length, done = length + len(text), m.end()
    if not done:
        return None

    def origin(start: int, end: int) -> tuple[int, int]:
        a, b = bisect_right(news, start) - 1, bisect_right(news, end - 1) - 1
        # Odd places hold decoded matches, which count as a whole.
        first = olds[a] if a % 2 else olds[a] + start - news[a]
        last = olds[b + 1] if b % 2 else olds[b] + end - news[b]
        return layer.origin(first, last)

    return Layer("".join(parts) + layer.text[done:], origin, layer.joined)


def _wrapped(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of base64 that is wrapped into lines.

    All lines are equally long but the last, which may be shorter. A short last line may also be the
    next word of the text around, and a shorter line before the first may belong to it or not, so
    such runs are given with and without these lines.
    """
    for run in _LINES.finditer(text):
        breaks = [m.span() for m in _BREAK.finditer(text, *run.span())]
        starts, ends = [run.start(), *(b for _, b in breaks)], [*(a for a, _ in breaks), run.end()]
        length = [b - a for a, b in zip(starts, ends)]
        first = 0
        while first < len(length):
            last = first
            while last + 1 < len(length) and length[last] == length[first] >= length[last + 1]:
                last += 1
            for a in {first, 0 if first == 1 and length[0] < length[1] else first}:
                for b in {last, last - 1 if length[last] < length[first] else last}:
                    if a < b and length[first] >= 16:
                        yield starts[a], ends[b]
            first = last + 1


def _from_base64(word: str) -> bytes:
    word = word.rstrip("=").replace("-", "+").replace("_", "/")
    # A single character beyond the last four holds no whole byte.
    word = word[:len(word) - (len(word) % 4 == 1)]
    return base64.b64decode(word + "=" * (-len(word) % 4))


def _starts(word: str) -> Iterator[int]:
    """Where base64 may begin in ``word``: at its start, or after a character that also divides paths and names.

    Base64 reads four characters at a time. So of the later places, only the first of each remainder by four is
    needed, unless compressed bytes begin there.
    """
    yield 0
    known = {0}
    for m in _DIVIDER.finditer(word, 0, len(word) - 16):
        at = m.end()
        if at % 4 not in known or _decompressor(_from_base64(word[at:at + 12])):
            known.add(at % 4)
            yield at


def _words(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start and end of each base64 word, and of those that lines divide, which are marked."""
    m = None
    for m in _BASE64.finditer(text):
        for at in _starts(m[0]):
            yield m.start() + at, m.end(), False
    if m:
        for start, end in _wrapped(text):
            yield start, end, True


def _decoded(layer: Layer, most: int, large: list) -> Iterator[Layer]:
    """What one step of decoding makes of a layer."""

    def of_whole(texts: Iterator[str], span: tuple[int, int], joined: bool) -> Iterator[Layer]:
        for text in texts:
            yield Layer(text, lambda start, end: layer.origin(*span), joined)

    if "%" in layer.text:
        packed = []

        def unquoted(m: re.Match) -> str:
            data = bytes.fromhex(m[0].replace("%", ""))
            texts = _texts(data, most, large)
            if _decompressor(data):
                packed.append((texts, m.span()))
            return next(texts)

        if inner := _replaced(layer, _PERCENT, unquoted):
            yield inner
        # Only the first block of a large text stands in place.
        for texts, span in packed:
            yield from of_whole(texts, span, layer.joined)
    if "\\u" in layer.text and (inner := _replaced(
            layer, _ESCAPES, lambda m: bytes.fromhex(m[0].replace("\\u", "")).decode("utf-16-be", "replace"))):
        yield inner
    for start, end, joined in _words(layer.text):
        data = _from_base64(_BREAK.sub("", layer.text[start:end]))
        yield from of_whole(_texts(data, most, large), (start, end), joined or layer.joined)


def _tightest(joined: set[tuple[Span, str]], single: set[tuple[Span, str]]) -> set[Span]:
    """The spans of secrets from joined lines, without those that contain another span of the same secret."""
    known: dict[tuple[int, str], list[tuple[int, int]]] = {}
    for (start, end, kind), secret in sorted(single):
        known.setdefault((kind, secret), []).append((start, end))
    kept = set()
    for (start, end, kind), secret in sorted(joined, key=lambda s: s[0][1] - s[0][0]):
        spans = known.setdefault((kind, secret), [])
        at = bisect_left(spans, (start, start))
        while at < len(spans) and spans[at][0] < end < spans[at][1]:
            at += 1
        if at == len(spans) or spans[at][0] >= end:
            insort(spans, (start, end))
            kept.add((start, end, kind))
    return kept


def find_secrets(text: str | None, most_layer_bytes: int = MOST_LAYER_BYTES) -> tuple[list[Span], set[Span], int]:
    """Plain secrets, all secrets with those below encodings, and how many layers were read in blocks.

    Each text is scanned, and then what one step of URL, Unicode-escape or base64 decoding (with
    decompression) makes of it, until nothing new appears. One text of each depth is held at a time. A
    text that was already seen at the same place is not taken up again, so encodings that contain
    themselves end. Spans are places in the original text; what lies in a base64 word is reported as
    that whole word, and what needs several lines of wrapped base64 as all its lines.

    Of a compressed layer over ``most_layer_bytes``, only a further encoding that is longer than the
    blocks' overlap may be read in part.
    """
    text = text or ""
    plain = find_plain(text)
    found: dict[bool, set[tuple[Span, str]]] = {False: {(s, text[s[0]:s[1]]) for s in plain}, True: set()}
    large: list[int] = []
    work, seen = [_decoded(Layer(text, lambda start, end: (start, end)), most_layer_bytes, large)], set()
    while work:
        if (inner := next(work[-1], None)) is None:
            work.pop()
            continue
        digest = hashlib.sha256(inner.text.encode(errors="surrogatepass")).digest()
        place = (digest, *inner.origin(0, len(inner.text))) if inner.text else None
        if place and place not in seen:
            seen.add(place)
            work.append(_decoded(inner, most_layer_bytes, large))
            found[inner.joined].update(((*inner.origin(a, b), kind), inner.text[a:b])
                                       for a, b, kind in find_plain(inner.text))
    return plain, {span for span, _ in found[False]} | _tightest(found[True], found[False]), len(large)


def scan_secrets(docs: DataFrame, most_layer_bytes: int = MOST_LAYER_BYTES) -> DataFrame:
    """doc_id, plain and found (arrays of start, end, kind, sorted; code points, end exclusive),
    and n_skipped (compressed layers over the limit, read in blocks) for each row of ``docs``.

    A null or empty text has no secrets; rows that repeat are scanned as often as they occur.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(some: list[Span]) -> list[dict]:
            return [{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in sorted(some, key=lambda s: (s[0], s[2], s[1]))]

        for batch in batches:
            rows = [find_secrets(t.as_py(), most_layer_bytes) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([spans(r[0]) for r in rows], pa.list_(span)),
                 pa.array([spans(r[1]) for r in rows], pa.list_(span)), pa.array([r[2] for r in rows], pa.int64())],
                ["doc_id", "plain", "found", "n_skipped"])

    spans = "array<struct<start: long, end: long, kind: string>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(scan, f"doc_id long, plain {spans}, found {spans}, n_skipped long")
