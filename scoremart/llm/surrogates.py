"""Surrogates for personal data: keyed stand-ins of the same type, format, script and gender.

Each entity is replaced by a value derived from a secret key, so the same entity gets the
same surrogate in every document (coreference). A name keeps its surrogate in every role; once
a title tells its gender, that holds in the whole corpus. Surrogates of all distinct entities
of the corpus are checked against each other and against the real values; whoever collides
draws again, so different entities stay different and no surrogate is somebody's real data.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremart.llm.storage import stored, unused
from scoremart.operators.joins import broadcast_if_few_rows

# Titles that introduce a person's name, by the gender they tell.
TITLES = {"Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Господин": "m",
          "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Señora": "f", "Госпожа": "f"}
# Phrases that introduce a name without telling a gender; they may begin a sentence.
INTRODUCTIONS = ["my name is", "ich heiße", "mein Name ist", "je m'appelle", "mon nom est", "me llamo", "mi nombre es", "меня зовут"]
# Draws after which the possible surrogates of a kind count as used up.
MOST_ATTEMPTS = 100
# Syllables that surrogate names are built from, and endings by gender of a given name.
SYLLABLES = {"latin": "ba be bo da de do fa fe ga go ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se ta te to va ve".split(),
             "cyrillic": "ба бе бо да де до га го ка ке ко ла ле ло ма ме мо на не но па пе ра ре ро са се та те то ва ве".split()}
ENDINGS = {"latin": {"m": ["rik", "lan", "mond", "ton"], "f": ["lina", "rita", "mira", "nella"], "": ["ner", "mann", "son", "ley"]},
           "cyrillic": {"m": ["слав", "мир", "тин", "дан"], "f": ["лина", "рита", "мира", "нна"], "": ["ченко", "вич", "дзе", "ян"]}}

_NUMBERS = {
    "phone": re.compile(r"(?<![\w.])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}(?!\w)"
                        r"|(?<![\w.])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w)"),
    "ip": re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"),
    "ssn": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
}
_DIGIT_GROUPS = re.compile(r"(?<![\w.-])(?=\d(?:[ -]?\d){12})\d+(?:[ -]\d+)*(?![\w-])")
_DOMAIN = re.compile(r"@[\w-]+(?:\.[\w-]+)+")
_LOCAL = re.compile(r"[\w.+%-]+\Z")
_KEY_ID = re.compile(r"\bAKIA[0-9A-Z]{16}\b")
_SECRET = re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s*[=:]\s*[\"']?([^\s\"']{6,})")
_NAME_CUES = [*TITLES, *INTRODUCTIONS, *(phrase[0].upper() + phrase[1:] for phrase in INTRODUCTIONS)]
_PERSON = re.compile(rf"\b({'|'.join(_NAME_CUES)})\.? ([^\W\d_]+(?:[ -][^\W\d_]+){{0,2}})")


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def find_cards(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of payment card numbers: 13 to 19 digits in whole groups, with a valid check digit.

    Other numbers may stand next to a card's, so all parts of a run of groups are tried, the longest first.
    """
    for run in _DIGIT_GROUPS.finditer(text):
        groups = [(m.start(), m.end()) for m in re.compile(r"\d+").finditer(text, run.start(), run.end())]
        parts = []
        for i in range(len(groups)):
            size = 0
            for j in range(i, len(groups)):
                size += groups[j][1] - groups[j][0]
                if size > 19:
                    break
                if size >= 13:
                    parts.append((-size, i, j + 1))
        free = [True] * len(groups)
        for _, i, j in sorted(parts):
            if all(free[i:j]) and luhn_valid("".join(text[a:b] for a, b in groups[i:j])):
                free[i:j] = [False] * (j - i)
                yield groups[i][0], groups[j - 1][1]


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of the entities in ``text``, in order and not overlapping.

    ``value`` is the same for all spellings of one entity: digits without separators, lower
    case for addresses and names. Once a title or a phrase has introduced a name, the family
    name and the given name count wherever they stand in the text.
    """
    found: list[tuple[int, int, str, str]] = []
    for at in _DOMAIN.finditer(text) if "@" in text else ():
        local = _LOCAL.search(text, max(0, at.start() - 64), at.start())
        if local:
            found.append((local.start(), at.end(), "email", text[local.start():at.end()].lower()))
    for kind, pattern in _NUMBERS.items():
        for m in pattern.finditer(text):
            digits = re.sub(r"\D", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            found.append((m.start(), m.end(), kind, m[0] if kind == "ip" else digits))
    found += [(a, b, "card", re.sub(r"\D", "", text[a:b])) for a, b in find_cards(text)]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "secret", m[0]) for m in _KEY_ID.finditer(text)]
    if "=" in text or ":" in text:
        found += [(m.start(1), m.end(1), "secret", m[1]) for m in _SECRET.finditer(text)]
    if any(cue in text for cue in _NAME_CUES):
        names: dict[str, str] = {}
        for m in _PERSON.finditer(text):
            parts = []
            for part in re.split("[ -]", m[2]):
                if not part[0].isupper():
                    break
                parts.append(part)
            for i, part in enumerate(parts):
                kind = f"name{TITLES.get(m[1], '') if i < len(parts) - 1 else ''}"
                names[part] = max(names.get(part, ""), kind)
        for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, names))})\b", text) if names else ():
            found.append((m.start(), m.end(), names[m[0]], m[0].lower()))
    out: list[tuple[int, int, str, str]] = []
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if not out or entity[0] >= out[-1][1]:
            out.append(entity)
    return out


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The stand-in for an entity's value, in the same canonical spelling as ``value``."""
    stream = int.from_bytes(hashlib.shake_256(
        hmac.digest(key, f"{kind}|{attempt}|{value}".encode(), "sha256")).digest(96), "big")

    def draw(n: int) -> int:
        nonlocal stream
        stream, out = divmod(stream, n)
        return out

    def shaped(text: str) -> str:
        letters = "abcdef" if re.fullmatch(r"[0-9a-f]+", text) else "abcdefghijklmnopqrstuvwxyz"
        return "".join(str(draw(10)) if c.isdigit() else letters[draw(len(letters))].upper() if c.isupper()
                       else letters[draw(len(letters))] if c.isalpha() else c for c in text)

    if kind == "email":
        local, _, domain = value.partition("@")
        return f"{shaped(local)}{'' if not attempt else draw(10 ** (2 + attempt))}@{shaped(domain.split('.')[0])}.example.org"
    if kind == "ip":
        kept = value.split(".")[:2 if value.startswith("192.168.") else 1 if value.startswith(("10.", "127.")) else 0]
        if len(kept) == 2 and attempt > 3:
            kept = ["10"]  # the larger private range, as this one seems to be full
        return ".".join(kept + [str(1 + draw(223 if i == 0 and not kept else 254)) for i in range(4 - len(kept))])
    if kind == "card":
        body = value[0] + "".join(str(draw(10)) for _ in value[2:])
        return next(body + str(d) for d in range(10) if luhn_valid(body + str(d)))
    if kind in ("phone", "ssn"):
        kept = max(0, len(value) - 10)
        return value[:kept] + "".join(str(draw(10)) for _ in value[kept:])
    if kind == "secret":
        kept = 4 if value.startswith("AKIA") else 0
        pieces = [value[:kept], shaped(value[kept:192]), value[192:] and hashlib.sha256(value.encode() + key).hexdigest()]
        return "".join(pieces)
    script = "cyrillic" if re.search("[Ѐ-ӿ]", value) else "latin"
    endings = ENDINGS[script][kind.removeprefix("name")]
    return "".join(SYLLABLES[script][draw(len(SYLLABLES[script]))] for _ in range(2 + attempt)) + endings[draw(len(endings))]


def _render(kind: str, original: str, value: str) -> str:
    """``value`` in the spelling of ``original``: its separators or its case."""
    if kind in ("phone", "card", "ssn"):
        digits = iter(value)
        return "".join(next(digits) if c.isdigit() else c for c in original)
    if kind.startswith("name"):
        return value.upper() if original.isupper() and len(original) > 1 else value.capitalize()
    return value


def _entities(text: Column) -> Column:
    @F.arrow_udf("array<struct<kind:string,value:string>>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([[{"kind": k, "value": v} for _, _, k, v in find_entities(t or "")]
                            for t in column.to_pylist()],
                           pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))
    return find(text)


def collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """The distinct entities (kind, value) that must not use their first surrogate, with ``drawn_as`` and ``attempt``.

    Of entities with one surrogate, the one with the fewest attempts keeps it, then the first by
    value. The others, and any whose surrogate is a real value of the corpus, try the next one.
    A name that is known in several roles is drawn as one kind, with a gender if one is known.
    Raises an error if no free surrogate is found in ``MOST_ATTEMPTS`` draws.
    """
    @F.arrow_udf("string")
    def stand_in(kind: pa.Array, value: pa.Array, attempt: pa.Array) -> pa.Array:
        return pa.array([surrogate(*row[:2], key, row[2]) for row in zip(
            kind.to_pylist(), value.to_pylist(), attempt.to_pylist())], pa.string())

    family = F.regexp_replace("kind", "^name.*", "name").alias("family")
    now = entities.groupBy(family, "value").agg(F.collect_set("kind").alias("kinds"), F.max("kind").alias("kind"), F.lit(0).alias("attempt"))
    real = entities.select(family, F.col("value").alias("stand_in"), F.lit(True).alias("real")).distinct()
    for _ in range(MOST_ATTEMPTS):
        drawn = stored(now.withColumn("stand_in", stand_in("kind", "value", "attempt")), "surrogates")
        owner = drawn.groupBy("family", "stand_in").agg(F.min(F.struct("attempt", "value")).alias("owner"))
        judged = drawn.join(owner, ["family", "stand_in"]).join(real, ["family", "stand_in"], "left").withColumn(
            "lost", F.col("real").isNotNull() | (F.struct("attempt", "value") != F.col("owner")))
        if judged.where("lost").isEmpty():
            return (drawn.select(F.explode("kinds").alias("kind"), "value", F.col("kind").alias("drawn_as"), "attempt")
                    .where("attempt > 0 OR kind <> drawn_as"))
        now = judged.select("family", "value", "kinds", "kind", (F.col("attempt") + F.col("lost").cast("int")).alias("attempt"))
    kinds = sorted(r.family for r in judged.where("lost").select("family").distinct().collect())
    raise ValueError(f"no free surrogates are left for: {', '.join(kinds)}")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced`` (replaces such a column).

    Finds e-mail addresses, phone, payment card and social security numbers, IP addresses,
    credentials, and names that a title or a phrase such as "my name is" introduces. Text without them, null and empty text stay as they are.
    """
    mentions = stored(docs.select("doc_id", F.explode(_entities(F.col("text"))).alias("e")).select("doc_id", "e.*"), "mentions")
    retried = stored(collisions(mentions.select("kind", "value").distinct(), key), "collisions")
    entry = "array<struct<kind:string,value:string,drawn_as:string,attempt:int>>"
    listed, of_doc = unused(docs, "retried", "of_doc")
    if retried.isEmpty():
        rows = docs.withColumn(listed, F.lit(None).cast(entry))
    else:
        of_docs = (mentions.distinct().join(retried, ["kind", "value"]).groupBy(F.col("doc_id").alias(of_doc))
                   .agg(F.collect_list(F.struct("kind", "value", "drawn_as", "attempt")).alias(listed)))
        rows = docs.join(broadcast_if_few_rows(of_docs, 100_000), F.col("doc_id").eqNullSafe(F.col(of_doc)), "left").drop(of_doc)

    @F.arrow_udf("struct<text:string,n:int>")
    def rewrite(text: pa.Array, retries: pa.Array) -> pa.Array:
        texts, counts = [], []
        for one, again in zip(text.to_pylist(), retries.to_pylist()):
            changed = {(r["kind"], r["value"]): (r["drawn_as"], r["attempt"]) for r in again or ()}
            parts, done, found = [], 0, find_entities(one or "")
            for start, end, kind, value in found:
                drawn_as, attempt = changed.get((kind, value), (kind, 0))
                new = surrogate(drawn_as, value, key, attempt)
                parts += [one[done:start], _render(kind, one[start:end], new)]
                done = end
            texts.append("".join([*parts, one[done:]]) if found else one)
            counts.append(len(found))
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(counts, pa.int32())], names=["text", "n"])

    return (rows.withColumn(listed, rewrite("text", listed)).withColumn("text", F.col(listed)["text"])
            .withColumn("n_replaced", F.col(listed)["n"]).drop(listed))
