"""PNG reading and writing with zlib and NumPy, for image columns.

Only what image tables need: decode any standard PNG (gray, gray with
alpha, RGB, RGBA, palette; bit depths 1 to 16; plain or interlaced) to 8-bit
RGB, and encode 8-bit RGB or gray arrays as PNG.  Decoding problems raise
:class:`ImageDecodeError` with a short reason, so callers can quarantine the
row instead of failing the job.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Channels per PNG colour type: gray, RGB, palette, gray + alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

# Adam7 interlace passes: (row start, column start, row step, column step).
ADAM7 = ((0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1))

MAX_PIXELS = 1 << 28


class ImageDecodeError(ValueError):
    """A file that is not a PNG this module can decode; the message is the reason."""


def sniff_format(data: bytes) -> str:
    """'png', 'jpeg' or 'unknown' from the leading bytes of a file."""
    if data[:8] == SIGNATURE:
        return "png"
    if data[:3] == b"\xff\xd8\xff":
        return "jpeg"
    return "unknown"


def _chunks(data: bytes):
    pos = 8
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + length]
        if len(body) < length:
            raise ImageDecodeError(f"truncated {kind.decode('latin-1')} chunk")
        yield kind, body
        pos += 12 + length
        if kind == b"IEND":
            return
    raise ImageDecodeError("missing IEND chunk (truncated file)")


def _paeth(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    p = a + b - c
    pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
    return np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))


def _unfilter(raw: np.ndarray, rows: int, row_bytes: int, bpp: int) -> np.ndarray:
    """Undo the per-scanline filters of one (sub-)image."""
    need = rows * (row_bytes + 1)
    if raw.size < need:
        raise ImageDecodeError("image data shorter than its header promises")
    lines = raw[:need].reshape(rows, row_bytes + 1)
    out = np.zeros((rows, row_bytes), dtype=np.uint8)
    prior = np.zeros(row_bytes, dtype=np.uint8)
    pad = (-row_bytes) % bpp
    for y in range(rows):
        kind, line = int(lines[y, 0]), lines[y, 1:]
        if kind == 0:
            cur = line.copy()
        elif kind == 1:
            cur = np.cumsum(np.concatenate([line, np.zeros(pad, np.uint8)]).reshape(-1, bpp), axis=0, dtype=np.uint8)
            cur = cur.reshape(-1)[:row_bytes]
        elif kind == 2:
            cur = line + prior
        elif kind in (3, 4):
            cur = line.astype(np.int32)
            up = prior.astype(np.int32)
            for x in range(0, row_bytes, bpp):
                hi = min(x + bpp, row_bytes)
                left = cur[x - bpp : hi - bpp] if x >= bpp else np.zeros(hi - x, np.int32)
                if kind == 3:
                    pred = (left + up[x:hi]) >> 1
                else:
                    ul = up[x - bpp : hi - bpp] if x >= bpp else np.zeros(hi - x, np.int32)
                    pred = _paeth(left, up[x:hi], ul)
                cur[x:hi] = (cur[x:hi] + pred) & 0xFF
            cur = cur.astype(np.uint8)
        else:
            raise ImageDecodeError(f"unknown scanline filter {kind}")
        out[y] = cur
        prior = cur
    return out


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Scanline bytes to an (h, w, channels) array of 8-bit samples (palette indices kept)."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, : width * channels].reshape(h, width, channels)
    if depth == 16:
        return rows[:, : width * channels * 2].reshape(h, width, channels, 2)[..., 0]
    bits = np.unpackbits(rows, axis=1)[:, : width * depth].reshape(h, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
    return (bits.astype(np.uint16) @ weights).astype(np.uint8).reshape(h, width, 1)


def decode_png(data: bytes) -> np.ndarray:
    """Decode a PNG file to an (height, width, 3) uint8 RGB array.

    Gray is copied into three channels; alpha is dropped without blending;
    16-bit samples keep their high byte; low bit depths of gray are scaled
    to the full 0..255 range.
    """
    if data[:8] != SIGNATURE:
        raise ImageDecodeError("not a PNG file")
    header = None
    palette = None
    idat = []
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            if len(body) != 13:
                raise ImageDecodeError("bad IHDR chunk")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None:
        raise ImageDecodeError("missing IHDR chunk")
    width, height, depth, ctype, _, _, interlace = header
    if ctype not in CHANNELS or depth not in (1, 2, 4, 8, 16):
        raise ImageDecodeError(f"unsupported colour type {ctype} or bit depth {depth}")
    if width == 0 or height == 0 or width * height > MAX_PIXELS:
        raise ImageDecodeError(f"bad image size {width}x{height}")
    if ctype == 3 and palette is None:
        raise ImageDecodeError("palette image without PLTE chunk")
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    except zlib.error as exc:
        raise ImageDecodeError(f"corrupt image data: {exc}") from None
    channels = CHANNELS[ctype]
    bpp = max(1, channels * depth // 8)

    def sub_image(w: int, h: int, offset: int) -> tuple[np.ndarray, int]:
        row_bytes = (w * channels * depth + 7) // 8
        rows = _unfilter(raw[offset:], h, row_bytes, bpp)
        return _samples(rows, w, channels, depth), offset + h * (row_bytes + 1)

    if interlace == 0:
        px, _ = sub_image(width, height, 0)
    elif interlace == 1:
        px = np.zeros((height, width, channels), dtype=np.uint8)
        offset = 0
        for r0, c0, dr, dc in ADAM7:
            w = (width - c0 + dc - 1) // dc if width > c0 else 0
            h = (height - r0 + dr - 1) // dr if height > r0 else 0
            if w and h:
                part, offset = sub_image(w, h, offset)
                px[r0::dr, c0::dc] = part
    else:
        raise ImageDecodeError(f"unknown interlace method {interlace}")

    if ctype == 3:
        idx = px[..., 0]
        if int(idx.max()) >= len(palette):
            raise ImageDecodeError("palette index out of range")
        return palette[idx]
    if depth < 8 and ctype == 0:
        px = (px.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    if channels in (1, 2):
        return np.repeat(px[..., :1], 3, axis=2)
    return np.ascontiguousarray(px[..., :3])


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def encode_png(pixels: np.ndarray, level: int = 6) -> bytes:
    """Encode an (h, w, 3) RGB or (h, w) gray uint8 array as a PNG file."""
    px = np.asarray(pixels, dtype=np.uint8)
    if px.ndim == 2:
        ctype, channels = 0, 1
    elif px.ndim == 3 and px.shape[2] == 3:
        ctype, channels = 2, 3
    else:
        raise ValueError("encode_png needs an (h, w) or (h, w, 3) array")
    h, w = px.shape[:2]
    lines = np.zeros((h, w * channels + 1), dtype=np.uint8)
    lines[:, 1:] = px.reshape(h, w * channels)
    header = struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)
    body = zlib.compress(lines.tobytes(), level)
    return SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", body) + _chunk(b"IEND", b"")
