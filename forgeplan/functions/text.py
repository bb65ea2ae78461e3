"""Line-oriented text rewriting as column expressions.

Lines are '\n'-separated; a '\r' stays part of its line. Regexes use Java's UNIX_LINES
flag ``(?d)`` so that only '\n' ends a line.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A web link run: 'http://' or 'https://' up to, not including, the next space, tab or newline.
LINK_RUN = r"(https?://[^ \t\n]*)"


def java_quote(text: str) -> str:
    """Quote a literal for a Java regex."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def unlines(parts: Column) -> Column:
    return F.array_join(parts, "\n")


def link_runs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(LINK_RUN), 1)


def render_links_and_breaks(text: Column) -> Column:
    """Wrap link runs in anchors, then end every line with '<br>' (no HTML escaping)."""
    linked = F.regexp_replace(text, LINK_RUN, '<a href="$1">$1</a>')
    broken = F.regexp_replace(linked, "\n", "<br>\n")
    return F.when((text == "") | text.endswith("\n"), broken).otherwise(F.concat(broken, F.lit("<br>")))


def set_keys(text: Column, settings: Sequence[tuple[str, Column | str]]) -> Column:
    """Every line starting with key K (exact case, column one) becomes 'K = V'; absent keys are
    not added.

    All keys are looked for in one pass over the lines. Keys hold no blanks. Where one key begins
    another, the shorter one counts for both, and of equal keys the last one: that is what
    applying the settings one after the other gives.
    """
    values = {key: value if isinstance(value, Column) else F.lit(value) for key, value in settings}
    if not values:
        return text
    keys = sorted(values, key=len)
    known = "^(?:" + "|".join(java_quote(key) for key in keys) + ")"
    new_lines = F.create_map(*[part for key in keys for part in (F.lit(key), F.concat(F.lit(f"{key} = "), values[key]))])

    def rewritten(line: Column) -> Column:
        return F.coalesce(F.try_element_at(new_lines, F.regexp_extract(line, known, 0)), line)

    return unlines(F.transform(lines(text), rewritten))


def _java_replacement(text: str) -> str:
    """Escape a literal for the replacement side of a Java regex substitution."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def replace_words(text: Column, word: str, replacement: str) -> Column:
    """Replace every whole-word occurrence of ``word`` (word characters: ASCII letters,
    digits and '_') with the literal ``replacement``."""
    return F.regexp_replace(text, rf"\b{java_quote(word)}\b", _java_replacement(replacement))


def replace_first_per_line(text: Column, literal: str, replacement: str) -> Column:
    """Replace the first occurrence of ``literal`` on each line with ``replacement``."""
    return F.regexp_replace(text, rf"(?dm)^(.*?){java_quote(literal)}", "$1" + _java_replacement(replacement))


def replace_whole_line(text: Column, old: str, new: str) -> Column:
    """Lines equal to ``old`` become ``new``."""
    return unlines(F.transform(lines(text), lambda l: F.when(l == old, F.lit(new)).otherwise(l)))


def strip_blocks(text: Column, start: str, end: str) -> Column:
    """Delete each run of lines from a line equal to ``start`` to the next line equal to
    ``end``, inclusive; an unclosed run goes to the end of the text."""
    pattern = rf"(?dms)^{java_quote(start)}$.*?(?:^{java_quote(end)}$\n?|\z)"
    return F.regexp_replace(text, pattern, "")


def insert_after_marker(text: Column, fragment: Column, marker: str) -> Column:
    """After every line containing ``marker`` insert ``fragment`` (which ends with '\n') as
    the following lines; NULL ``fragment`` leaves the text unchanged."""
    body = F.regexp_replace(fragment, r"\n\z", "")
    parts = lines(text)
    injected = unlines(F.transform(parts, lambda l: F.when(l.contains(marker), F.concat(l, F.lit("\n"), body)).otherwise(l)))
    last_marked = F.element_at(parts, -1).contains(marker)
    result = F.when(last_marked, F.concat(injected, F.lit("\n"))).otherwise(injected)
    return F.when(fragment.isNull(), text).otherwise(result)


def manifest_values(text: Column, key: str) -> Column:
    """Values of whole lines '<key>=<v>' where v is ASCII letters, digits, '-', '+', '.' or
    spaces; lines containing '..' are dropped first. In file order."""
    value = rf"^{re.escape(key)}=[-+A-Za-z0-9. ]+\z"
    kept = F.filter(lines(text), lambda l: ~l.contains(".."))
    return F.transform(F.filter(kept, lambda l: l.rlike(value)), lambda l: F.substring(l, F.lit(len(key) + 2), F.length(l)))
