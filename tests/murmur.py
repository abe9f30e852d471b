"""Murmur3 x86 32-bit over 4- and 8-byte values, as Spark's ``hash`` applies
it (seed 42, each argument's hash seeding the next); used to check keys
independently of Spark."""

import struct

C1, C2, M32 = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & M32


def _mix_k1(k1):
    k1 = (k1 * C1) & M32
    return (_rotl(k1, 15) * C2) & M32


def _mix_h1(h1, k1):
    h1 ^= k1
    return (_rotl(h1, 13) * 5 + 0xE6546B64) & M32


def _fmix(h1, length):
    h1 ^= length
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & M32
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & M32
    return h1 ^ (h1 >> 16)


def _signed(h):
    return h - (1 << 32) if h & 0x80000000 else h


def hash_int(v: int, seed: int) -> int:
    return _signed(_fmix(_mix_h1(seed & M32, _mix_k1(v & M32)), 4))


def hash_long(v: int, seed: int) -> int:
    v &= (1 << 64) - 1
    h1 = _mix_h1(seed & M32, _mix_k1(v & M32))
    h1 = _mix_h1(h1, _mix_k1(v >> 32))
    return _signed(_fmix(h1, 8))


def hash_double(d: float, seed: int) -> int:
    if d == 0.0:
        d = 0.0
    return hash_long(struct.unpack("<q", struct.pack("<d", d))[0], seed)


def location_id(lat: float, lon: float) -> int:
    return hash_double(lon, hash_double(lat, 42))


def fact_id(date_id: int, hour: int, loc: int) -> int:
    return hash_int(loc, hash_int(hour, hash_long(date_id, 42)))
