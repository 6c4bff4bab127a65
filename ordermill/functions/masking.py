"""PII masking with keyed hashes."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import as_column

SECRET_CONFIG_KEY = "spark.ordermill.masking.secret"
_SHA256_BLOCK_BYTES = 64


def hmac_sha256(value: Column | str, key: bytes) -> Column:
    """Return the hex HMAC-SHA256 (RFC 2104) of the UTF-8 text, or null for null input."""
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_pad, outer_pad = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(
        F.sha2(F.concat(inner_pad, as_column(value).cast("binary")), 256)
    )
    return F.sha2(F.concat(outer_pad, inner_hash), 256)


def mask(value: Column | str, secret: str, purpose: str) -> Column:
    """Return a deterministic token that cannot be reversed or guessed without ``secret``.

    Each ``purpose`` has its own derived key, so tokens cannot be linked across columns and the
    secret itself never appears in a query plan.
    """
    return hmac_sha256(value, derive_key(secret, purpose))


def derive_key(secret: str, purpose: str) -> bytes:
    """Derive a PBKDF2 key that reveals neither the secret nor the keys for other purposes."""
    if not secret:
        raise ValueError("Masking needs a secret.")
    return hashlib.pbkdf2_hmac(
        "sha256", secret.encode(), purpose.encode(), iterations=10_000
    )


def derive_secret_from_rows(df: DataFrame) -> str:
    """Derive a deterministic secret from distinct rows. Reproducing it requires all of ``df``."""
    digest = F.sha2(F.to_json(F.struct("*")), 256).alias("digest")
    chunks = [
        F.conv(F.substring("digest", pos, 15), 16, 10).cast("long")
        for pos in range(1, 61, 15)
    ]
    return str(tuple(df.select(digest).agg(*map(F.bit_xor, chunks)).first()))
