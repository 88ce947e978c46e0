"""NumPy kernels for one lead segment: band-pass filter and QRS detection.

They run inside Arrow-batched pandas UDFs (see ``operators.detection``), one
segment (one lead of one patient-window) at a time; Spark partitions and
shuffles the segments.

The filter is a windowed-sinc FIR band-pass (Hamming window) of order
``0.3 * fs`` applied forward and backward, so it has zero phase.

The detector follows Hamilton and Tompkins (IEEE Trans. Biomed. Eng. 33(12),
1986) and Hamilton, "Open Source ECG Analysis" (Computers in Cardiology 29,
2002): differentiate, rectify and average over 80 ms; keep peaks with no
larger peak within 200 ms; classify them against a threshold between the
running means of the last eight noise and QRS peak heights; reject
low-slope peaks within 360 ms of a beat as T waves; and after 1.5 average
R-R intervals without a beat, search back at half the threshold.
"""

from __future__ import annotations

import numpy as np

BAND_LOW_HZ = 3.0
BAND_HIGH_HZ = 45.0
ORDER_PER_HZ = 0.3

AVERAGE_S = 0.08
REFRACTORY_S = 0.2
T_WAVE_S = 0.36
SEARCH_BACK_RR = 1.5
THRESHOLD_COEF = 0.3125
HISTORY = 8
R_SEARCH_S = 0.1


def bandpass_taps(fs: float, low: float = BAND_LOW_HZ, high: float = BAND_HIGH_HZ,
                  order_per_hz: float = ORDER_PER_HZ) -> np.ndarray:
    """Windowed-sinc band-pass taps (odd length, Hamming window)."""
    numtaps = max(3, int(order_per_hz * fs))
    if numtaps % 2 == 0:
        numtaps += 1
    high = min(high, 0.49 * fs)
    m = np.arange(numtaps) - (numtaps - 1) / 2.0
    def lowpass(cut):
        return 2.0 * cut / fs * np.sinc(2.0 * cut / fs * m)
    taps = (lowpass(high) - lowpass(low)) * np.hamming(numtaps)
    # Unit gain at the centre of the pass band.
    centre = (low + high) / 2.0
    gain = np.abs(np.sum(taps * np.exp(-2j * np.pi * centre / fs * np.arange(numtaps))))
    return taps / gain if gain > 0 else taps


def zero_phase_filter(x: np.ndarray, taps: np.ndarray) -> np.ndarray:
    """Forward-backward FIR filtering with odd reflection at both ends."""
    x = np.asarray(x, dtype=float)
    if x.size == 0:
        return x
    pad = min(3 * len(taps), x.size - 1)
    if pad > 0:
        head = 2 * x[0] - x[pad:0:-1]
        tail = 2 * x[-1] - x[-2:-pad - 2:-1]
        ext = np.concatenate([head, x, tail])
    else:
        ext = x
    y = np.convolve(ext, taps, mode="same")
    y = np.convolve(y[::-1], taps, mode="same")[::-1]
    return y[pad:pad + x.size] if pad > 0 else y


def bandpass(x: np.ndarray, fs: float, low: float = BAND_LOW_HZ, high: float = BAND_HIGH_HZ) -> np.ndarray:
    if fs is None or not np.isfinite(fs) or fs <= 2 * low:
        return np.asarray(x, dtype=float)
    return zero_phase_filter(x, bandpass_taps(fs, low, high))


def _candidate_peaks(ma: np.ndarray, refractory: int) -> np.ndarray:
    """Local maxima of the averaged slope with no larger maximum within ``refractory``."""
    if ma.size < 3:
        return np.empty(0, dtype=np.int64)
    interior = np.flatnonzero((ma[1:-1] > ma[:-2]) & (ma[1:-1] >= ma[2:])) + 1
    blocked = np.zeros(ma.size, dtype=bool)
    kept: list[int] = []
    for p in interior[np.argsort(-ma[interior], kind="stable")]:
        if not blocked[p]:
            kept.append(int(p))
            blocked[max(0, p - refractory):p + refractory + 1] = True
    return np.array(sorted(kept), dtype=np.int64)


def hamilton_peaks(x: np.ndarray, fs: float, th: float = THRESHOLD_COEF) -> np.ndarray:
    """R-peak positions (0-based) of a filtered lead segment."""
    x = np.asarray(x, dtype=float)
    if fs is None or not np.isfinite(fs) or fs <= 0 or x.size < 4:
        return np.empty(0, dtype=np.int64)
    width = max(1, int(round(AVERAGE_S * fs)))
    slope = np.abs(np.diff(x, prepend=x[0]))
    ma = np.convolve(slope, np.ones(width) / width, mode="full")[: x.size]
    refractory = int(REFRACTORY_S * fs)
    t_wave = int(T_WAVE_S * fs)
    peaks = _candidate_peaks(ma, refractory)
    if peaks.size == 0:
        return peaks

    learn = min(x.size, int(2 * fs))
    first = peaks[peaks < learn]
    qrs_level = float(ma[first].max()) if first.size else float(ma[peaks].max())
    qrs_buf = [qrs_level] * HISTORY
    noise_buf = [0.0] * HISTORY
    rr_buf: list[int] = []
    beats: list[int] = []
    beat_slopes: list[float] = []
    pending_noise: list[int] = []

    def threshold() -> float:
        qm, nm = float(np.mean(qrs_buf)), float(np.mean(noise_buf))
        return nm + th * (qm - nm)

    def accept(p: int) -> None:
        if beats:
            rr_buf.append(p - beats[-1])
            del rr_buf[:-HISTORY]
        beats.append(p)
        beat_slopes.append(float(ma[p]))
        qrs_buf.append(float(ma[p]))
        del qrs_buf[0]

    for p in peaks:
        p = int(p)
        # Search back: a long pause means a beat below threshold was missed.
        if beats and rr_buf:
            rr_mean = float(np.mean(rr_buf))
            if p - beats[-1] > SEARCH_BACK_RR * rr_mean:
                lost = [q for q in pending_noise if q - beats[-1] > refractory and ma[q] > 0.5 * threshold()]
                if lost:
                    best = max(lost, key=lambda q: ma[q])
                    accept(best)
                pending_noise = []
        if ma[p] > threshold():
            if beats and p - beats[-1] < t_wave and ma[p] < 0.5 * beat_slopes[-1]:
                noise_buf.append(float(ma[p]))
                del noise_buf[0]
                continue
            accept(p)
            pending_noise = []
        else:
            noise_buf.append(float(ma[p]))
            del noise_buf[0]
            pending_noise.append(p)

    # Map each slope peak back to the largest absolute value shortly before it.
    search = max(1, int(R_SEARCH_S * fs))
    delay = width // 2
    out = []
    for b in beats:
        lo = max(0, b - delay - search)
        hi = min(x.size, b + 1)
        out.append(lo + int(np.argmax(np.abs(x[lo:hi]))))
    return np.unique(np.array(out, dtype=np.int64))
