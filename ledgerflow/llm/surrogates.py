"""Personal data replaced by keyed surrogates of the same type and format.

Detected are email addresses, IPv4 addresses, phone numbers, card numbers, US social security numbers
and names of persons: a known given name or a title before a capitalised word, with further given names
or initials between.  Where a text names a person in full, later mentions of the surname alone count too.

A surrogate comes from a keyed permutation of all strings of the same layout: digits stay digits,
letters stay letters of the same script and case, and punctuation stays.  A permutation maps equal
entities to equal surrogates and different ones to different surrogates, in every task and run with
the same key, so no table of past choices is needed.  Known given names are exchanged among names of
the same gender and script, and none stays as it is; card numbers keep their check digit right or wrong.
``surrogate_collisions`` checks the distinctness over a whole table.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import text_slices
from ledgerflow.sources.tables import table_path

# Only a default for trials: surrogates can be reversed by anyone who has the key.
TRIAL_KEY = "replace this key"

# Given names by gender and script.
GIVEN_NAMES = {
    "female Latin": "Anna Maria Laura Julia Sarah Emma Sofia Claire Marie Elena Linda Susan Karen Nancy Lisa Emily "
                    "Alice Jennifer Mary Elizabeth Ann Barbara Patricia Jessica Margaret Olga Natalia Irina Tatiana "
                    "Carmen Isabel Lucia Ingrid Petra Sabine Monika Nicole Camille Amy Helen",
    "male Latin": "James John Robert Michael William David Thomas Daniel Paul Mark Peter Hans Pierre Carlos Juan Luis "
                  "Andreas Stefan Richard Joseph Christopher Charles Matthew Anthony Steven Andrew George Kevin Brian "
                  "Edward Ivan Sergei Dmitri Jorge Miguel Pedro Klaus Wolfgang Jean Philippe",
    "female Cyrillic": "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Юлия Екатерина",
    "male Cyrillic": "Иван Александр Сергей Дмитрий Андрей Алексей Михаил Николай Владимир Павел",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora"
_NAMES = {name: group.split() for group in GIVEN_NAMES.values() for name in group.split()}

_CAPITALISED = r"[^\W\d_a-zа-я][\w'-]+"
_INITIAL = r"[^\W\d_a-zа-я]\."
_TITLE = "|".join(TITLES.split())
_GIVEN = "|".join([*_NAMES, *map(str.upper, _NAMES)])
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS = {
    "email": r"[\w.+-]*\w@\w[\w-]*(?:\.[\w-]*\w)+",
    "ip": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w+-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){1,4}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "person": rf"(?<!\w)(?:(?:{_TITLE})\.? (?:{_INITIAL} ?)*{_CAPITALISED}(?: {_CAPITALISED})?"
              rf"|(?:{_GIVEN})(?: (?:{_GIVEN})(?!\w)| {_INITIAL})* {_CAPITALISED})",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# A quick test that every text with an entity passes.
_HINT = r"@|\d[\d.() -]{6}|(?:" + _GIVEN + "|" + _TITLE + r")\.? \S"

# Runs of letters that are permuted among themselves.
_ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
              "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω",
              # Hebrew, Arabic, kana, Chinese characters and Korean syllables
              *("".join(map(chr, range(first, last + 1))) for first, last in (
                  (0x5D0, 0x5EA), (0x621, 0x63A), (0x641, 0x64A), (0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FA5),
                  (0xAC00, 0xD7A3)))]
_PLACES = {letter: (alphabet, i) for alphabet in _ALPHABETS for i, letter in enumerate(alphabet)}


class Surrogates:
    """Replaces entities under one key."""

    def __init__(self, key: str):
        self.key = key.encode()

    def permute(self, sizes: list[int], values: list[int], label: str) -> list[int]:
        """A keyed permutation of all number sequences whose places run below ``sizes``."""
        # Each half is shifted by a keyed digest of the other, which can be undone step by step.
        middle = len(sizes) // 2
        halves = [0, 0]
        spans = [1, 1]
        for i, (size, value) in enumerate(zip(sizes, values)):
            half = i >= middle
            halves[half] = halves[half] * size + value
            spans[half] *= size
        for turn in range(6):
            own = turn % 2
            message = f"{label}:{sizes}:{turn}:{halves[1 - own]}".encode()
            halves[own] = (halves[own] + int.from_bytes(hmac.digest(self.key, message, "sha256"))) % spans[own]
        out = []
        for i in reversed(range(len(sizes))):
            halves[i >= middle], value = divmod(halves[i >= middle], sizes[i])
            out.append(value)
        return out[::-1]

    def letters(self, text: str, label: str) -> str:
        """Permute letters and digits within their alphabets; case and other characters stay."""
        lowered = [c.lower() for c in text]
        places = [i for i, c in enumerate(lowered) if c in _PLACES]
        values = self.permute([len(_PLACES[lowered[i]][0]) for i in places], [_PLACES[lowered[i]][1] for i in places], label)
        out = list(text)
        for i, value in zip(places, values):
            new = _PLACES[lowered[i]][0][value]
            out[i] = new.upper() if text[i] != lowered[i] else new
        return "".join(out)

    def digits(self, text: str, label: str, keep: int = 0) -> str:
        """Permute all digits but the first ``keep``, whatever stands between them."""
        own = [int(c) for c in text if c.isdecimal()]
        new = iter(own[:keep] + self.permute([10] * (len(own) - keep), own[keep:], f"{label}{own[:keep]}"))
        return "".join(str(next(new)) if c.isdecimal() else c for c in text)

    def email(self, text: str) -> str:
        name, _, top = text.rpartition(".")
        return f"{self.letters(name, 'email' + top.lower())}.{top}"

    def ip(self, text: str) -> str:
        return ".".join(map(str, self.permute([256] * 4, [int(x) for x in text.split(".")], "ip")))

    def ssn(self, text: str) -> str:
        return self.digits(text, "ssn")

    def phone(self, text: str) -> str:
        country = re.match(r"\+(\d+)", text)
        return self.digits(text, "phone", len(country[1]) if country and len(country[1]) < 4 else 0)

    def card(self, text: str) -> str:
        digits = "".join(filter(str.isdecimal, text))
        body = self.digits(digits[:-1], "card")
        body += str((_check_digit(body) + int(digits[-1]) - _check_digit(digits[:-1])) % 10)
        new = iter(body)
        return "".join(next(new) if c.isdecimal() else c for c in text)

    def given_name(self, name: str) -> str:
        """Another name of the group, further on in its list by a keyed number of places."""
        names = _NAMES[name]
        step = 1 + int.from_bytes(hmac.digest(self.key, names[0].encode(), "sha256")) % (len(names) - 1)
        return names[(names.index(name) + step) % len(names)]

    def person(self, text: str) -> str:
        def word(part: str) -> str:
            if part.rstrip(".") in TITLES.split():
                return part
            if part in _NAMES:
                return self.given_name(part)
            if part.isupper() and part.capitalize() in _NAMES:
                return self.given_name(part.capitalize()).upper()
            # Letters are permuted in lower case, so "SMITH" and "Smith" stay one name.
            return self.letters(part, "person")

        return " ".join(map(word, text.split(" ")))

    def replace(self, text: str) -> tuple[str, list[dict]]:
        """The text with surrogates, and its entities: ``kind, start, end, entity, surrogate``."""
        spans = [(match.start(), match.end(), match.lastgroup) for match in _ANY.finditer(text)]
        surnames = {text[start:end].split(" ")[-1] for start, end, kind in spans if kind == "person"} - _NAMES.keys()
        # A word that the text also has in lower case is an ordinary one at the start of a sentence.
        surnames = {form for name in surnames if name.lower() == name or not re.search(rf"(?<!\w){re.escape(name.lower())}(?!\w)", text)
                    for form in (name, name.capitalize(), name.upper())}
        if surnames:
            again = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(surnames)))})(?!\w)")
            gaps = zip([0, *(end for _, end, _ in spans)], [*(start for start, _, _ in spans), len(text)])
            spans += [(m.start(), m.end(), "person") for start, end in list(gaps) for m in again.finditer(text, start, end)]
        found, parts, at = [], [], 0
        for start, end, kind in sorted(spans):
            replace: Callable[[str], str] = getattr(self, kind)
            new = replace(text[start:end])
            found.append({"kind": kind, "start": start, "end": end, "entity": text[start:end], "surrogate": new})
            parts += [text[at:start], new]
            at = end
        return "".join([*parts, text[at:]]), found


def _check_digit(digits: str) -> int:
    """The digit that completes a card number."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


ENTITY = "struct<kind:string,start:int,end:int,entity:string,surrogate:string>"


def replace_personal_data(docs: DataFrame, key: str = TRIAL_KEY, text_col: str = "text") -> DataFrame:
    """Replace personal data in the text column and add ``entities``, the list of what was replaced.

    Null texts stay null, with an empty list.  All other columns stay; one named ``entities`` is
    replaced.  The list holds the original entities, so drop it before publishing.
    """
    docs = docs.drop("entities") if text_col != "entities" else docs
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields] + [f"entities array<{ENTITY}>"])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("entity", pa.string()), ("surrogate", pa.string())]))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            for part in text_slices(batch, text_col):
                texts = part.column(text_col)
                hinted = pc.fill_null(pc.match_substring_regex(texts, _HINT), False)
                new = [surrogates.replace(text) for text in texts.filter(hinted).to_pylist()]
                changed = pc.replace_with_mask(texts, hinted, pa.array([text for text, _ in new], texts.type))
                found = iter(new)
                entities = pa.array([next(found)[1] if hint else [] for hint in hinted.to_pylist()], kind)
                columns = [changed if name == text_col else part.column(name) for name in part.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, entities], [*part.schema.names, "entities"])

    return docs.mapInArrow(compute, schema)


def surrogate_collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates shared by different entities, with their number; empty when distinctness holds.

    Spellings of one entity that differ in case or punctuation only count as one.
    """
    plain = [F.lower(F.regexp_replace(f"e.{c}", r"[\s()+.-]", "")) for c in ("entity", "surrogate")]
    return (replaced.select(F.explode("entities").alias("e"))
            .select("e.kind", plain[0].alias("entity"), plain[1].alias("surrogate")).distinct()
            .groupBy("kind", "surrogate").count().where("count > 1"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many entities that were."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return replace_personal_data(docs).withColumn("n_entities", F.size("entities")).drop("entities")
