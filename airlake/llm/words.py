"""Words of a text without regard to case and punctuation."""

_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_FOLD = bytes.maketrans(bytes(range(65, 91)) + _MARKS, bytes(range(97, 123)) + b" " * len(_MARKS))


def folded_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 ``text``, with A-Z as a-z and ASCII punctuation as space."""
    return text.translate(_FOLD).split()
