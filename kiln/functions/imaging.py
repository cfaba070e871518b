"""Per-image NumPy kernels: gray conversion, resampling, tensors and quality measures.

These are the small per-row helpers that the image operators run inside
Arrow-batched pandas UDFs; Spark does the partitioning and the aggregation
around them.  Images are ``(height, width, 3)`` uint8 RGB arrays or
``(height, width)`` gray arrays; measures work in float64, so nothing
saturates or wraps around.

Borders of 3x3 and 5x5 filters reflect without repeating the edge pixel:
index -1 reads index 1 and index n reads n - 2.
"""

from __future__ import annotations

import functools
import math

import numpy as np

# Luma weights of ITU-R BT.601, in thousandths, for R, G and B.
LUMA_WEIGHTS = (299, 587, 114)


def to_gray(rgb: np.ndarray) -> np.ndarray:
    """8-bit luma ``floor((299 R + 587 G + 114 B + 500) / 1000)``."""
    x = rgb.astype(np.int32)
    r, g, b = LUMA_WEIGHTS
    return ((r * x[..., 0] + g * x[..., 1] + b * x[..., 2] + 500) // 1000).astype(np.uint8)


def _reflect(img: np.ndarray, pad: int) -> np.ndarray:
    return np.pad(img, pad, mode="reflect")


def laplacian_variance(gray: np.ndarray) -> float:
    """Population variance of the response to ``[[0,1,0],[1,-4,1],[0,1,0]]``."""
    x = _reflect(gray.astype(np.float64), 1)
    resp = x[:-2, 1:-1] + x[2:, 1:-1] + x[1:-1, :-2] + x[1:-1, 2:] - 4.0 * x[1:-1, 1:-1]
    return float(resp.var())


def tenengrad(gray: np.ndarray) -> float:
    """Mean Sobel gradient magnitude ``sqrt(Gx^2 + Gy^2)``."""
    x = _reflect(gray.astype(np.float64), 1)
    gx = (x[:-2, 2:] + 2.0 * x[1:-1, 2:] + x[2:, 2:]) - (x[:-2, :-2] + 2.0 * x[1:-1, :-2] + x[2:, :-2])
    gy = (x[2:, :-2] + 2.0 * x[2:, 1:-1] + x[2:, 2:]) - (x[:-2, :-2] + 2.0 * x[:-2, 1:-1] + x[:-2, 2:])
    return float(np.sqrt(gx * gx + gy * gy).mean())


def high_frequency_ratio(gray: np.ndarray, radius: float = 30.0) -> float | None:
    """Share of 2-D spectral power strictly farther than ``radius`` from the centred zero frequency."""
    x = gray.astype(np.float64)
    spec = np.fft.fftshift(np.fft.fft2(x))
    power = spec.real**2 + spec.imag**2
    total = float(power.sum())
    if total == 0.0:
        return None
    h, w = x.shape
    yy, xx = np.ogrid[:h, :w]
    dist2 = (yy - h // 2) ** 2 + (xx - w // 2) ** 2
    return float(power[dist2 > radius * radius].sum() / total)


def _box_mean(x: np.ndarray, size: int) -> np.ndarray:
    pad = size // 2
    p = _reflect(x, pad)
    c = np.cumsum(np.cumsum(p, axis=0), axis=1)
    c = np.pad(c, ((1, 0), (1, 0)))
    h, w = x.shape
    s = c[size : size + h, size : size + w] - c[:h, size : size + w] - c[size : size + h, :w] + c[:h, :w]
    return s / float(size * size)


def mean_local_std(gray: np.ndarray, size: int = 5) -> float:
    """Mean over pixels of the standard deviation in a ``size`` x ``size`` box."""
    x = gray.astype(np.float64)
    m1 = _box_mean(x, size)
    m2 = _box_mean(x * x, size)
    return float(np.sqrt(np.maximum(m2 - m1 * m1, 0.0)).mean())


def glcm_contrast(gray: np.ndarray) -> float:
    """Mean squared difference of neighbours at distance 1, averaged over four directions."""
    x = gray.astype(np.float64)
    pairs = (
        (x[:, :-1], x[:, 1:]),  # (0, 1)
        (x[:-1, :-1], x[1:, 1:]),  # (1, 1)
        (x[:-1, :], x[1:, :]),  # (1, 0)
        (x[:-1, 1:], x[1:, :-1]),  # (1, -1)
    )
    means = [float(((a - b) ** 2).mean()) if a.size else math.nan for a, b in pairs]
    return float(np.mean(means))


QUALITY_MEASURES = {
    "laplacian_variance": laplacian_variance,
    "tenengrad": tenengrad,
    "high_frequency_ratio": high_frequency_ratio,
    "mean_local_std": mean_local_std,
    "glcm_contrast": glcm_contrast,
}


@functools.lru_cache(maxsize=256)
def _resample_weights(n_in: int, n_out: int) -> np.ndarray:
    """(n_out, n_in) weights of antialiased bilinear resampling.

    The triangle filter is widened by the shrink factor when shrinking, so
    every input pixel contributes; each output row of weights sums to 1.
    """
    scale = n_in / n_out
    fscale = max(scale, 1.0)
    center = (np.arange(n_out) + 0.5) * scale
    lo = np.maximum((center - fscale + 0.5).astype(np.int64), 0)
    hi = np.minimum((center + fscale + 0.5).astype(np.int64), n_in)
    j = np.arange(n_in)[None, :]
    k = np.maximum(0.0, 1.0 - np.abs((j - center[:, None] + 0.5) / fscale))
    k = np.where((j >= lo[:, None]) & (j < hi[:, None]), k, 0.0)
    total = k.sum(axis=1, keepdims=True)
    w = np.divide(k, total, out=np.zeros_like(k), where=total > 0)
    w.setflags(write=False)
    return w


def resize(rgb: np.ndarray, height: int, width: int) -> np.ndarray:
    """Antialiased bilinear resize, horizontal pass first, 8-bit rounding between passes."""
    h, w = rgb.shape[:2]
    out = rgb
    if w != width:
        wx = _resample_weights(w, width)
        planes = out.astype(np.float64).transpose(2, 0, 1) @ wx.T
        out = np.clip(np.rint(planes), 0, 255).astype(np.uint8).transpose(1, 2, 0)
    if h != height:
        wy = _resample_weights(h, height)
        planes = wy @ out.astype(np.float64).transpose(2, 0, 1)
        out = np.clip(np.rint(planes), 0, 255).astype(np.uint8).transpose(1, 2, 0)
    return np.ascontiguousarray(out)


def resize_shorter(rgb: np.ndarray, size: int) -> np.ndarray:
    """Resize so the shorter side is ``size``; the longer becomes ``floor(size * long / short)``."""
    h, w = rgb.shape[:2]
    if h <= w:
        nh, nw = size, int(size * w / h)
    else:
        nh, nw = int(size * h / w), size
    return resize(rgb, nh, nw)


def center_crop(img: np.ndarray, size: int) -> np.ndarray:
    """The centred ``size`` x ``size`` square; offsets round halves to even."""
    h, w = img.shape[:2]
    top = int(round((h - size) / 2.0))
    left = int(round((w - size) / 2.0))
    if top < 0 or left < 0:
        raise ValueError(f"image {h}x{w} is smaller than the crop {size}")
    return img[top : top + size, left : left + size]


def to_tensor(rgb: np.ndarray, normalize: bool = True) -> np.ndarray:
    """Channel-first float32 values ``p / 255``, or ``(p / 255 - 0.5) / 0.5`` when normalized."""
    t = rgb.astype(np.float32).transpose(2, 0, 1) / np.float32(255.0)
    if normalize:
        t = (t - np.float32(0.5)) / np.float32(0.5)
    return t.reshape(-1)


def tensor_to_rgb(t: np.ndarray, height: int, width: int, low: float = -1.0, high: float = 1.0) -> np.ndarray:
    """Channel-first floats in ``[low, high]`` back to (h, w, 3) uint8; rounding halves to even."""
    v = (np.asarray(t, dtype=np.float64).reshape(3, height, width) - low) / (high - low)
    return np.rint(np.clip(v, 0.0, 1.0) * 255.0).astype(np.uint8).transpose(1, 2, 0).copy()


def random_resized_crop(
    rng: np.random.Generator,
    rgb: np.ndarray,
    size: int,
    area: tuple[float, float] = (0.08, 1.0),
    ratio: tuple[float, float] = (3.0 / 4.0, 4.0 / 3.0),
    attempts: int = 10,
) -> np.ndarray:
    """A random crop of a random share of the area and aspect ratio, resized to ``size`` square.

    After ``attempts`` failed draws, falls back to the largest centred crop
    whose aspect ratio lies within ``ratio``.
    """
    h, w = rgb.shape[:2]
    total = h * w
    log_r = (math.log(ratio[0]), math.log(ratio[1]))
    for _ in range(attempts):
        target = total * rng.uniform(area[0], area[1])
        aspect = math.exp(rng.uniform(*log_r))
        cw = int(round(math.sqrt(target * aspect)))
        ch = int(round(math.sqrt(target / aspect)))
        if 0 < cw <= w and 0 < ch <= h:
            top = int(rng.integers(0, h - ch + 1))
            left = int(rng.integers(0, w - cw + 1))
            return resize(rgb[top : top + ch, left : left + cw], size, size)
    in_ratio = w / h
    if in_ratio < ratio[0]:
        cw, ch = w, int(round(w / ratio[0]))
    elif in_ratio > ratio[1]:
        ch, cw = h, int(round(h * ratio[1]))
    else:
        cw, ch = w, h
    top, left = (h - ch) // 2, (w - cw) // 2
    return resize(rgb[top : top + ch, left : left + cw], size, size)
