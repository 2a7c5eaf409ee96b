"""Token ids for the n-gram model: each word's id combines its hash and its word shape.

Giving all out-of-vocabulary words the same probability would make spam look too fluent, as spam is
mostly such words. Word shapes distinguish `WIN!!` and `free$$$` from a rare but ordinary word.
"""

import string

import numpy as np

from streetledger.llm.words import TokenizedTexts, splitmix64

# Text boundaries and excessive word repeats (stutters) use reserved shape ids.
BOUNDARY, STUTTER, FIRST_SHAPE = 1, 2, 3
MAX_REPEATS = 3
# Character classes for word shapes. Any other character, including non-ASCII, counts as lowercase.
CHARACTER_CLASSES = (
    string.punctuation,
    ".!?",
    ",;:",
    string.digits,
    string.ascii_uppercase,
)
LENGTH_BUCKET_BOUNDS = (3, 12, 24)
N_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 1
SHAPES = range(
    BOUNDARY, FIRST_SHAPE + N_CHARACTER_CLASSES**3 * (len(LENGTH_BUCKET_BOUNDS) + 1)
)
SHAPE_MASK = (1 << SHAPES[-1].bit_length()) - 1


def _encode_token_ids(hashes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & ~SHAPE_MASK | shapes.astype(np.int64)


_SPECIAL_TOKENS = np.array([BOUNDARY, STUTTER], np.uint64)
BOUNDARY_TOKEN, STUTTER_TOKEN = _encode_token_ids(
    splitmix64(_SPECIAL_TOKENS), _SPECIAL_TOKENS
).tolist()


def _compute_word_shapes(words: TokenizedTexts) -> np.ndarray:
    class_by_byte = np.zeros(256, np.int16)
    for class_id, characters in enumerate(CHARACTER_CLASSES, start=1):
        class_by_byte[list(characters.encode())] = class_id
    data = np.frombuffer(words.data, np.uint8)
    lengths = words.ends - words.starts
    shapes = sum((lengths >= bound).astype(np.int16) for bound in LENGTH_BUCKET_BOUNDS)
    for offsets in (
        words.starts,
        np.maximum(words.starts, words.ends - 2),
        words.ends - 1,
    ):
        shapes = shapes * N_CHARACTER_CLASSES + class_by_byte[data[offsets]]
    return shapes


def tokens(words: TokenizedTexts) -> np.ndarray:
    """Return each word's token id. Occurrences past `MAX_REPEATS` in a row get `STUTTER_TOKEN`."""
    hashes = words.hashes()
    ids = _encode_token_ids(hashes, FIRST_SHAPE + _compute_word_shapes(words))
    is_repeat = np.zeros(len(ids) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.bounds] = False
    index = np.arange(len(ids))
    ids[index - np.maximum.accumulate(index * ~is_repeat[:-1]) >= MAX_REPEATS] = (
        STUTTER_TOKEN
    )
    return ids
