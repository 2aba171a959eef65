"""Personal data in texts: e-mail and network addresses, card, phone and account numbers, logins and secrets.

One Aho-Corasick pass over each text finds the places where such data can stand: at-signs, plus signs and digits in a
row, schemes of urls, and words like "iban" or "password".  A small parser for each kind then reads outwards from that
place, and checks what it read.  Text without such places costs no more than the pass.

Base spans follow four fixed patterns:

* email  ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``
* ip     four numbers of at most 255, joined by dots
* card   13 to 19 digits with single blanks or hyphens between them, passing the Luhn check
* phone  ``\\+[0-9][\\x20().0-9-]+[0-9]`` with 9 to 15 digits

They are the leftmost ones of each kind that don't overlap; one that fails its check is dropped.  More spans come from
what surrounds a place: e-mail addresses with letters beyond ASCII or a written-out "(at)", card numbers next to other
numbers, phone and account numbers after a word that names them, logins within urls, and secrets.

Defined results for odd input: null counts as empty; an empty text has no spans; repeated rows give repeated rows; the
time for a text grows with its length alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone", "account", "login", "secret")
BASE_KINDS = KINDS[:4]

# Words that announce a value, by what follows them.
CUES = {
    "phone_word": ("phone", "telefon", "teléfono", "téléphone", "mobile", "tel."),
    "account_word": ("iban", "account", "konto", "cuenta", "compte"),
    "secret_word": ("password", "passwort", "api_key", "apikey", "secret", "token"),
    "written_at": ("(at)", "[at]", " at "),
    "scheme": ("://",),
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ANY_DOMAIN = re.compile(r"[\w-]++(?:\.[\w-]++)++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_CARD_GROUPS = re.compile(r"(?<![0-9])(?:[3-6][0-9]{12,18}|[3-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NAMED_PHONE = re.compile(r"[a-z]{0,8}[ .:]{1,4}(\(?[0-9][ ()/.0-9-]{5,24}[0-9])(?![0-9])", re.I)
_IBAN = re.compile(r"[ .:]{1,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])", re.I)
_NAMED_ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?|nummer))?[ ]?[:#=]?[ ]?([0-9](?:[ -]?[0-9]){7,17})(?![0-9])", re.I)
_SECRET = re.compile(r"[\"']?[ ]{0,2}[:=][ ]{0,2}[\"']?([A-Za-z0-9_+/.~-]{12,}=*)")
_WRITTEN_DOMAIN = re.compile(r" ?([A-Za-z0-9-]+(?: ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]+)+)", re.I)
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")


@cache
def _places() -> ahocorasick.Automaton:
    """Finds every place where a parser has to look; each pattern carries its parser's name and its length."""
    found = ahocorasick.Automaton()
    patterns = {"@": "at"}
    digits = "0123456789"
    patterns |= {f"+{d}": "plus" for d in digits}
    patterns |= {f"{a}{between}{b}": "digits" for a in digits for b in digits for between in ("", " ", "-")}
    patterns |= {f"{a}.{b}": "dotted" for a in digits for b in digits}
    patterns |= {spelt: name for name, cues in CUES.items() for cue in cues for spelt in (cue, cue.upper(), cue.title())}
    for text, name in patterns.items():
        found.add_word(text, (name, len(text)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _back(text: str, at: int, stop: int, member: Callable[[str], bool]) -> int:
    """Where the run of ``member`` characters begins that ends before ``at``; not before ``stop``."""
    while at > stop and member(text[at - 1]):
        at -= 1
    return at


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "").upper()
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Base spans and further spans (kind, start, end) of ``text``, by kind and start; ends are exclusive."""
    text = text or ""
    base: list[Span] = []
    more: set[Span] = set()
    done = dict.fromkeys(("at", "wide", "plus", "digits", "dotted"), 0)  # end of the last match of each parser
    for last, (place, size) in _places().iter(text):
        start, end = last + 1 - size, last + 1
        if start < done.get(place, 0):
            continue
        if place == "at":
            low = _back(text, start, done["at"], _LOCAL.__contains__)
            domain = _DOMAIN.match(text, end)
            if low < start and domain:
                base.append(("email", low, domain.end()))
                done["at"] = domain.end()
            wide_low = _back(text, start, done["wide"], lambda c: c in _LOCAL or c.isalpha())
            wide = _ANY_DOMAIN.match(text, end)
            if wide_low < start and wide:
                more.add(("email", wide_low, wide.end()))
                done["wide"] = wide.end()
        elif place == "dotted":
            match = _IP.match(text, _back(text, start, done["dotted"], "0123456789".__contains__))
            if match:
                done["dotted"] = match.end()
                # A part of more than three digits is compared without its leading zeros.
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                    base.append(("ip", match.start(), match.end()))
        elif place == "digits":
            match = _CHAIN.match(text, start)
            done["digits"] = match.end()
            if match.end() - match.start() < 13:
                continue
            digits = _digits(match[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                base.append(("card", match.start(), match.end()))
            else:
                more.update(("card", m.start(), m.end()) for m in _CARD_GROUPS.finditer(text, match.start(), match.end())
                            if _luhn(_digits(m[0])))
        elif place == "plus":
            match = _PHONE.match(text, start)
            if match:
                done["plus"] = match.end()
                if 9 <= len(_digits(match[0])) <= 15:
                    base.append(("phone", match.start(), match.end()))
        elif place == "phone_word":
            match = _NAMED_PHONE.match(text, end)
            if match and 7 <= len(_digits(match[1])) <= 15:
                more.add(("phone", *match.span(1)))
        elif place == "account_word":
            match = _IBAN.match(text, end)
            if match and _is_iban(match[1]):
                more.add(("account", *match.span(1)))
            elif match := _NAMED_ACCOUNT.match(text, end):
                more.add(("account", *match.span(1)))
        elif place == "secret_word":
            match = _SECRET.match(text, end)
            if match and any(c.isdigit() for c in match[1]) and any(c.isalpha() for c in match[1]):
                more.add(("secret", *match.span(1)))
        elif place == "written_at":
            near = start - 1 if text[start - 1:start] == " " else start
            low = _back(text, near, max(0, near - 64), _LOCAL.__contains__)
            match = _WRITTEN_DOMAIN.match(text, end)
            if low < near and match:
                more.add(("email", low, match.end()))
        elif place == "scheme":
            match = _LOGIN.match(text, end)
            if match:
                more.add(("login", *match.span()))

    def in_order(spans) -> list[Span]:
        return sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:]))

    return in_order(base), in_order(more.difference(base))


def joined(spans: list[Span]) -> str:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


_SPANS = "array<struct<kind: string, start: long, end: long>>"


def find_personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its id, the base spans, all spans, and both joined to text with a digest of the first."""
    id_type = docs.schema[id_col].dataType.simpleString()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(spans: list[list[Span]]) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in of_text] for of_text in spans], kind)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(value.as_py()) for value in batch.column(1)]
            base = [spans for spans, _ in found]
            every = [sorted(spans + more, key=lambda span: (KINDS.index(span[0]), *span[1:])) for spans, more in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), rows(base), rows(every),
                pa.array([hashlib.sha256(joined(spans).encode()).hexdigest() for spans in base], pa.string()),
                pa.array([joined(spans) for spans in every], pa.string())],
                ["doc_id", "base", "found", "base_sha256", "spans"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        scan, f"doc_id {id_type}, base {_SPANS}, found {_SPANS}, base_sha256 string, spans string")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind in angle brackets; null stays null.

    Spans that overlap are replaced as one, under the name of the first.
    """
    @F.pandas_udf("string")
    def replaced(texts):
        def one(text):
            if text is None:
                return None
            base, more = find_spans(text)
            parts, at = [], 0
            for kind, start, end in sorted(base + more, key=lambda span: (span[1], -span[2])):
                if start >= at:
                    parts += [text[at:start], f"<{kind}>"]
                at = max(at, end)
            return "".join(parts) + text[at:]
        return texts.map(one)

    return docs.withColumn(text_col, replaced(F.col(text_col)))
