"""Block tokenization, 64-bit n-gram hashing, and integer array compression for shuffles."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from basketry.llm.kernels.batches import split_words

# A token's label is the hash of its word. A space can never be a word, so its hash serves as both the end-of-text
# marker and the start-of-text context for the next text.
BOUNDARY_HASH = np.uint64(xxhash.xxh3_64_intdigest(" "))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))


def extended(contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Extend each context key with a token. The empty context has key 0, so a unigram's key equals its label."""
    return contexts * _HASH_MULTIPLIER + labels


def get_context_keys(keys: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Recover context keys by removing the last token from each n-gram key. Inverse of `extended`."""
    return (keys - labels) * _HASH_MULTIPLIER_INVERSE


def tokenize_block(texts: pa.Array) -> tuple[bytes, bytes, np.ndarray]:
    """Tokenize and dictionary-encode a block of texts.

    Returns the compressed vocabulary of labels (most frequent first), the compressed vocabulary indices of the
    tokens, and the token count of each text.
    """
    words, codes, n_words = split_words(pc.ascii_lower(texts))
    labels = np.array(
        [
            *map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)),
            BOUNDARY_HASH,
        ],
        np.uint64,
    )
    codes = np.insert(codes, np.cumsum(n_words), len(words))
    order = np.argsort(-np.bincount(codes), kind="stable")
    return (
        compress_ints(labels[order]),
        compress_ints(np.argsort(order).astype(np.uint32)[codes]),
        n_words + 1,
    )


def decode_token_hashes(vocabulary: bytes, codes: bytes) -> np.ndarray:
    """Decode the output of `tokenize_block` into a flat array of token hashes, in text order."""
    return expanded(vocabulary)[expanded(codes).view(np.int64)]


def compute_ngram_keys(labels: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token, and a mask of n-grams that do not cross a text boundary."""
    padded = np.concatenate([np.full(order - 1, BOUNDARY_HASH), labels])
    first, *rest = (padded[offset : offset + len(labels)] for offset in range(order))
    is_within_text = reduce(
        np.logical_and,
        (tokens != BOUNDARY_HASH for tokens in rest[:-1]),
        np.ones(len(labels), bool),
    )
    return reduce(extended, rest, first), is_within_text


def compress_ints(values: np.ndarray, byte_shuffle: bool = True) -> bytes:
    """Compress unsigned integers with Zstandard.

    ``byte_shuffle`` groups bytes into planes, which suits small values. Disable it for large, repeated values.
    """
    byte_width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    matrix = (
        values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :byte_width]
    )
    compressor = zstandard.ZstdCompressor(level=1 if byte_shuffle else 3).compressobj(
        matrix.size
    )
    chunks = [
        compressor.compress(chunk.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for chunk in (matrix.T if byte_shuffle else [matrix])
    ]
    return b"".join([bytes([byte_width, byte_shuffle]), *chunks, compressor.flush()])


def expanded(content: bytes) -> np.ndarray:
    """Decompress the output of `compress_ints`."""
    byte_width, byte_shuffle = content[:2]
    raw_bytes = np.frombuffer(zstandard.decompress(content[2:]), np.uint8)
    matrix = np.zeros((len(raw_bytes) // byte_width, 8), np.uint8)
    for byte_index, plane in enumerate(
        raw_bytes.reshape(byte_width, -1)
        if byte_shuffle
        else raw_bytes.reshape(-1, byte_width).T
    ):
        matrix[:, byte_index] = plane
    return matrix.view("<u8").ravel()


def compress_sorted_ints(values: np.ndarray) -> bytes:
    """Delta-encode and compress integers sorted in ascending order."""
    return compress_ints(np.diff(values, prepend=np.uint64(0)))


def expanded_sorted(content: bytes) -> np.ndarray:
    """Decompress the output of `compress_sorted_ints`."""
    return np.cumsum(expanded(content))
