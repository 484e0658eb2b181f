"""Find secrets in texts that hold source code or configuration.

Fixed patterns find values assigned to well-known names, access keys and long hexadecimal
strings.  Beside them, a small lexer reads assignments in the syntaxes that programs and
configuration files share (``name = "text"``, ``name: text``, ``"name": "text"``, ``NAME=text``,
``name => 'text'``, sums of literals) as pairs of a name and a literal.  A name on the right
side is a constant: its literals also go to the name on the left, through any number of steps.
A literal's score combines the most sensitive name that it reaches with its own variety.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{16,}")

# The left side of an assignment, with or without a type, and what may stand on its right side.
TARGET = re.compile(r"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)(?:[ \t]*+:[ \t]*+[A-Za-z_][\w.]*+(?=[ \t]*+=[^=~]))?+"""
                    r"""["'\]]{0,2}[ \t]*+(?:=>|:=|=(?![=~])|:(?![:/]))[ \t]*+""", re.ASCII)
QUOTED = re.compile(r'''[A-Za-z]{0,2}(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`((?:[^`\\\n]|\\.)*+)`)''')
BARE = re.compile(r"""[^\s"'`,;(){}\[\]<>|+=]++={0,2}+""")
REFERENCE = re.compile(r"\$?\{?([A-Za-z_$][\w$.-]*+)\}?", re.ASCII)
PLUS = re.compile(r"\s*+\+\s*+")
WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# How much a word of a name says that its value is secret.
SENSITIVE = dict.fromkeys(("password", "passwd", "passphrase", "pwd", "secret", "token", "credential", "credentials",
                           "apikey", "bearer", "jwt"), 1.0) | dict.fromkeys(
    ("pass", "key", "auth", "login", "session", "cookie", "salt", "signature", "pin"), 0.7)
KEY_OWNERS = {"api", "access", "private", "encryption", "signing", "master", "account"}
# Last words of names whose values only describe a secret.
DESCRIPTIONS = {"name", "file", "path", "url", "uri", "length", "size", "count", "type", "id", "field", "label", "prompt",
                "hint", "expiry", "ttl", "policy"}
PLACEHOLDER = re.compile(r"(?i)change_?me|your[_-]|example|placeholder|dummy|<.*>|\$\{|\{\{|^(.)\1*$|^(?:none|null|true|false)$")
SHORTEST = 8
THRESHOLD = 0.6


class Literal(NamedTuple):
    start: int
    end: int
    value: str  # of the whole sum that it is part of
    quoted: bool


def name_score(name: str) -> float:
    """0 to 1: how likely a name is to hold a secret."""
    words = [w.lower() for w in WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIONS or "public" in words:
        return 0.0
    owned = any(a in KEY_OWNERS and b == "key" for a, b in zip(words, words[1:]))
    return 1.0 if owned else max(SENSITIVE.get(w, 0.0) for w in words)


def value_score(value: str, quoted: bool) -> float:
    """0 to 1: how much variety a literal has; 0 for placeholders and plain words."""
    if len(value) < SHORTEST or PLACEHOLDER.search(value) or not quoted and value.isalpha():
        return 0.0
    bits = sum(n * math.log2(len(value) / n) for n in Counter(value).values())
    return (0.5 + min(0.5, bits / 128)) * (0.5 if " " in value else 1.0)


def pairs(text: str) -> tuple[dict[str, list[Literal]], dict[str, set[str]]]:
    """Literals of every assigned name, and for every constant the names that it is assigned to."""
    literals: dict[str, list[Literal]] = defaultdict(list)
    used_by: dict[str, set[str]] = defaultdict(set)
    for target in TARGET.finditer(text):
        name, at, found = target[1], target.end(), []
        while True:
            if term := QUOTED.match(text, at):
                found.append((term.start(term.lastindex), term.end(term.lastindex), True))
            elif term := BARE.match(text, at):
                if text[term.end():term.end() + 1] == "(":  # a call
                    break
                if source := REFERENCE.fullmatch(term[0]):
                    used_by[source[1]].add(name)
                found.append((*term.span(), False))
            else:
                break
            more = PLUS.match(text, term.end())
            if not more:
                break
            at = more.end()
        value = "".join(text[start:end] for start, end, _ in found)
        literals[name] += [Literal(start, end, value, quoted) for start, end, quoted in found]
    return literals, used_by


def sensitive_literals(text: str) -> list[tuple[int, int, str, float]]:
    """Start, end, most sensitive name and score of each literal that looks secret."""
    if "=" not in text and ":" not in text:
        return []
    literals, used_by = pairs(text)
    # Names in descending order of score hand their score to the constants they are made of.
    makes: dict[str, list[str]] = defaultdict(list)
    for constant, targets in used_by.items():
        for target in targets:
            makes[target].append(constant)
    reached: dict[str, tuple[str, float]] = {}
    for score, name in sorted(((name_score(n), n) for n in literals), key=lambda x: (-x[0], x[1])):
        waiting = [name] if score else []
        while waiting:
            constant = waiting.pop()
            if constant not in reached:
                reached[constant] = name, score
                waiting += makes.get(constant, ())
    found = set()
    for name, (target, score) in reached.items():
        for literal in literals.get(name, ()):
            constant = not literal.quoted and text[literal.start:literal.end].strip("${}") in literals
            total = 0.0 if constant else score * value_score(literal.value, literal.quoted)
            if total >= THRESHOLD:
                found.add((literal.start, literal.end, target, round(total, 3)))
    return sorted(found)


def find(text: str) -> list[dict]:
    """All spans of one text, by start and kind; ends are exclusive."""
    spans = [(m.start(), 0, m.end(), m[1], None) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), None, None) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end(), None, None) for m in HEX.finditer(text)]
    spans += [(start, 3, end, name, score) for start, end, name, score in sensitive_literals(text)]
    return [dict(zip(("start", "kind", "end", "name", "score"), s)) for s in sorted(spans, key=lambda s: s[:3])]


def spans(text: Column) -> Column:
    """Spans of a text column: start, kind (an index of ``KINDS``), end, name and score.

    Positions count characters.  ``name`` is the assigned name, where there is one, and
    ``score`` that of a literal.  Null and empty texts have no spans; equal texts have equal
    spans; texts are searched whole, in time proportional to their length.
    """
    @F.pandas_udf("array<struct<start:int,kind:int,end:int,name:string,score:double>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([find(t) for t in texts], dtype=object)

    return found(F.coalesce(text, F.lit("")))


def as_text(found: Column) -> Column:
    """Spans as "kind:start:end", joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
