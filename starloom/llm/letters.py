"""Words made of chosen ASCII characters and everything beyond ASCII, cut out of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable


def word_cutter(kept: str) -> Callable[[str | None], list[bytes]]:
    """A function that lower-cases A-Z and returns a text's runs of ``kept`` and non-ASCII characters, as UTF-8.

    ``kept`` holds lower-case ASCII characters. A NULL text has no words.
    """
    wanted = set(kept.encode()) | set(range(128, 256))
    table = bytes(b if b in wanted else ord(" ") for b in range(256))
    # no other white space is left, so splitting at any is splitting at spaces
    return lambda text: (text or "").encode("utf-8", "replace").lower().translate(table).split()
