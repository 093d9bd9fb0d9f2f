"""Punctuation-pattern lists: entry cleaning and safe fusing.

A list is applied entry by entry, in list order; the empty entry and repeated
entries are skipped.  Consecutive entries that each match exactly one literal
character can be applied as one character class without changing the result:
each replacement writes a space, which none of them matches, so no entry can
see text created by another.  Fusing cuts the number of regex passes over
every line, which is most of the text-cleaning cost.
"""

from __future__ import annotations

import string

_META = set(".^$|?*+()[]{}\\")
_ASCII_PUNCT = set(string.punctuation)


def effective_patterns(entries: list[str]) -> list[str]:
    """Entries in order without the empty entry and without repeats."""
    seen: set[str] = set()
    out: list[str] = []
    for entry in entries:
        if entry is None or entry == "" or entry in seen:
            continue
        seen.add(entry)
        out.append(entry)
    return out


def literal_char(pattern: str) -> str | None:
    """The one character a pattern matches literally, or None."""
    if len(pattern) == 1 and pattern not in _META and pattern != " " and not pattern.isspace():
        return pattern
    if len(pattern) == 2 and pattern[0] == "\\" and pattern[1] in _ASCII_PUNCT:
        return pattern[1]
    return None


def _class_of(chars: list[str]) -> str:
    body = "".join("\\" + c if c in _ASCII_PUNCT else c for c in chars)
    return f"[{body}]"


def fused_regexes(patterns: list[str]) -> list[str]:
    """Regexes with the same effect as applying ``patterns`` one by one."""
    out: list[str] = []
    run: list[str] = []
    for pattern in patterns:
        ch = literal_char(pattern)
        if ch is not None:
            if ch not in run:
                run.append(ch)
            continue
        if run:
            out.append(_class_of(run) if len(run) > 1 else patterns_for_char(run[0]))
            run = []
        out.append(pattern)
    if run:
        out.append(_class_of(run) if len(run) > 1 else patterns_for_char(run[0]))
    return out


def patterns_for_char(ch: str) -> str:
    """A regex matching exactly the character ``ch``."""
    return "\\" + ch if ch in _ASCII_PUNCT else ch
