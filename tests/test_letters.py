"""Mis-decoded letters. The damaged texts are made here on purpose."""

from __future__ import annotations

import random
import unicodedata

from pyspark.sql import functions as F
from scrubjay.reports.books import catalog_letters, shifted_rows_repair_corrected

LETTERS = "àáâãäåæçèéêëìíîïñòóôõöøùúûüÿßÀÉÜ¿«»°"


def misread(text: str) -> str:
    """UTF-8 taken for Windows-1252; bytes without a character there stay as they are."""
    return "".join(bytes([b]).decode("cp1252") if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D) else chr(b) for b in text.encode())


def restored_plainly(text: str | None) -> str | None:
    """The same steps, one character at a time."""
    if text is None:
        return None
    moved = {bytes([b]).decode("cp1252"): b for b in range(128, 160) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)}

    def byte(char: str) -> int:
        return ord(char) if ord(char) < 256 else moved.get(char, 0)

    at = 0
    while (at := text.find("Ã?Â", at)) >= 0:
        if at + 3 < len(text) and 0x80 <= byte(text[at + 3]) < 0xC0:
            text = text[:at] + "Ã" + text[at + 3 :]
        at += 1
    at = 0
    while at < len(text):
        for size in (2, 3):
            try:
                char = bytes(map(byte, text[at : at + size])).decode()
            except ValueError:
                continue
            if len(char) == 1 and (0x80 <= ord(char) < 0x100 or 0x2000 <= ord(char) < 0x3000):
                text, at = text[:at] + char + text[at + size :], -1
                break
        at += 1
    for old, new in (("Ã?Â", "à"), ("í²", "ò"), ("í¨", "è"), ("í¡", "à")):
        text = text.replace(old, new)
    near = [any(unicodedata.category(c) == "Ll" for c in text[max(i - 1, 0) : i] + text[i + 1 : i + 2]) for i in range(len(text))]
    return "".join("í" if char == "Ã" and beside else char for char, beside in zip(text, near))


def test_catalogue_letters(spark, data_root):
    for folder in ("odd", "sf0.01"):
        before = shifted_rows_repair_corrected(spark, f"{data_root}/{folder}").select("isbn", "title", "author", "publisher").collect()
        expected = [(row[0], *map(restored_plainly, row[1:])) for row in before]
        got = [tuple(row) for row in catalog_letters(spark, f"{data_root}/{folder}").collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, expected))
        assert sum(row[1] != new[1] for row, new in zip(before, expected)) > 0
