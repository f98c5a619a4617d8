"""Simulate common kinds of data corruption in uploads."""

from __future__ import annotations

import random

_CORRUPTION_TOKENS = [
    *(bytes([byte]) for byte in b"{}[],:\"'\\\n\t0.e-/\x00\xff"),
    b"NaN",
    b"null",
    b"]]",
    b",{}",
]


def corrupt_body(body: bytes, rng: random.Random) -> bytes:
    """Apply one random corruption: truncate the body, delete or replace a byte, or insert or append a token."""
    offset = rng.randrange(len(body))
    token = rng.choice(_CORRUPTION_TOKENS)
    head, tail = body[:offset], body[offset:]
    return rng.choice(
        [
            head,
            head + tail[1:],
            head + token + tail,
            head + token + tail[1:],
            body + token,
        ]
    )
