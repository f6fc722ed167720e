"""Tokenization, n-gram and hashing expressions for free text."""

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_ASCII_LOOKALIKES = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"


def tokenize_words(text: str) -> str:
    """Split text into lowercase ASCII alphanumeric tokens."""
    for character in _ASCII_LOOKALIKES:
        text = f"replace({text}, '{character}', ' ')"
    return rf"regexp_extract_all(lower({text}), r'\p{{Alnum}}+', 0)"


def ngram_at(word_array: str, n: int) -> str:
    """Build the n-gram at `place`, for use in `transform(word_array, (word, place) -> ...)`; null if out of bounds."""
    next_words = "".join(
        f", ' ', get({word_array}, place + {offset})" for offset in range(1, n)
    )
    return f"concat(word{next_words})"


def word_ngrams(word_array: str, n: int) -> str:
    """Build all space-joined n-grams of an array column, dropping those that contain a null word."""
    return f"array_compact(transform({word_array}, (word, place) -> {ngram_at(word_array, n)}))"


def digest(text: str) -> str:
    """Hash text to a binary SHA-256 digest, safe to use as a fixed-size key."""
    return f"unhex(sha2({text}, 256))"
