"""Finding secrets: fixed patterns of credentials, and literals that code or
configuration assigns to names such as password.

The second way reads assignments (name = "value", name: value, "name": "value",
settings["name"] = "value", name: type = "value"), follows constants from name to
name, and scores each literal by what it is assigned to and how random it looks."""

import math
import re
from collections import Counter

from shoplog.llm.text import per_text

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Order of kinds among findings with one start.
KINDS = ("assign", "access", "hex", "named")

# A declared type: str, Optional[str], Array<string>, String?, str | None, &'static str
_TYPE = (
    r"""(?:&(?:'\w+[ \t]+)?)?[A-Za-z_][\w.]*+(?:\[[^\]\n=]{0,80}\]+|<[^>\n=]{0,80}>+)?\??"""
    r"""(?:[ \t]*\|[ \t]*[A-Za-z_][\w.]*+)*"""
)
# name (quoted, it may end a subscript), operator or type and =, then a quoted literal or a bare value that ends at
# white space or punctuation; a bare value follows a type only after a = between spaces, as = can also end a value.
# A name starts where its run of characters does and is read once, so time grows with the text alone.
_PAIR = re.compile(
    r"""(?<![A-Za-z0-9_.-])[0-9.-]*+([A-Za-z_][A-Za-z0-9_.-]*+)(?:["'](?:[ \t]*\])?)?[ \t]*"""
    rf"""(?::[ \t]*{_TYPE}(?:[ \t]*=[ \t]*(?=["'])|[ \t]+=[ \t]+)|(?::=|=>|==?|:)[ \t]*)"""
    r"""(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s,;#"'(){}\[\]]+))"""
)
# How strongly a part of a name says that its value is secret.
_SENSITIVE = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 2, "credential": 2,
    "credentials": 2, "apikey": 3, "privatekey": 3, "accesskey": 3, "auth": 1, "key": 1, "signature": 1,
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PLACEHOLDER = re.compile(r"(?i)^(x+|\*+|\.+|none|null|true|false|changeme|example.*|your.*|<.*>|\$.*|%.*)$")
NAMED_SCORE = 5.0


def name_weight(name: str) -> int:
    """The sensitivity of a name: that of its strongest part, or of two parts
    joined, as in api_key."""
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((_SENSITIVE.get(part, 0) for part in parts + joined), default=0)


def literal_weight(value: str) -> float:
    """How much a literal looks like a secret: up to 4 bits of entropy a
    character, less for short or plain words; 0 for placeholders."""
    if len(value) < 8 or " " in value or _PLACEHOLDER.match(value):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(entropy, 4.0) if kinds > 1 else 0.0


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals whose own name, or a name they are passed on to, is
    sensitive enough for how they look."""
    known: dict[str, tuple[str, int, int]] = {}
    found = set()
    for pair in _PAIR.finditer(text):
        name = pair[1]
        group = next(g for g in (2, 3, 4) if pair[g] is not None)
        literal = (pair[group], *pair.span(group))
        if group == 4 and pair[4] in known:  # a constant passed on
            literal = known[pair[4]]
        known[name] = literal
        weight = name_weight(name)
        if weight and weight + literal_weight(literal[0]) >= NAMED_SCORE and literal_weight(literal[0]):
            found.add(literal[1:])
    return sorted(found)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, by start, then kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [("named", *span) for span in assigned_literals(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


# Column function: a text's findings; NULL and empty texts have none.
secrets_in = per_text(
    "found array<struct<kind string, start int, end int>>",
    lambda: lambda text: ([dict(zip(("kind", "start", "end"), f)) for f in find_secrets(text)],),
)
