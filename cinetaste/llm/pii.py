"""Personal data and secrets in whole texts, by weak supervision.

Four kinds have a strict format (e-mail, IP address, payment card, phone) and are found by pattern
and checksum. Secrets such as passwords and access keys have none. Candidates for these are long runs
with a digit, and whatever stands after a name such as "password" or "passport number". Labelers vote
on each (known formats, a gazetteer of names, the characters around it, its shape), and
expectation-maximisation estimates how reliable each labeler is. The resulting soft labels train a
naive Bayes classifier that decides on candidates without a name. After a name a secret can look like
anything, so there the votes decide, each weighed by its labeler's reliability.

All work on texts is column expressions. The driver gets one table of counts per combination of
votes and features, whose size the labelers bound, however many texts there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns by kind. Possessive repeats and the look-behind keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+"

BYTE = r"0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
KINDS = ("email", "ip", "card", "phone", "secret")

#: Names that stand before a secret. The short ones are looked for at the start of a word only.
NAME = (r"(?i:(?>password|passwd|passphrase|passcode|pwd|secret|token|credential|(?:api|access|private)[\x20_.-]?key"
        r"|(?<![a-z])(?:passport|pass|authorization|auth|bearer|ssn|social\x20security)))")
#: What may stand between a name and its value: the rest of the name, a sign, a filler word, a quote.
LINK = (r"(?i:s|[0-9]++)?+(?:[_.-][A-Za-z0-9_.-]++|(?i:key|id|value|number))?+(?![A-Za-z0-9])[\"'`\])]{0,2}+"
        r"(?:[\x20\t]*+[=:>(|~,-]++[\x20\t]*+|[\x20\t]++)(?:(?i:is|was|bearer|basic|number|no\.?|nr\.?)[\x20\t:=#]++){0,2}+[\"'`]?+")
#: A value goes on to the closing quote, at most 200 characters away if it has blanks, or to the next blank or tag.
VALUE = (r"(?:(?<=\")[^\"\s]++(?=\")|(?<=')[^'\s]++(?=')|(?<=\")[^\"\n]{1,200}+(?=\")|(?<=')[^'\n]{1,200}+(?=')"
         r"|(?!</|<\w++>|(?<=[\"'`])[\"'`])\S[^\s&<]*+(?:(?!</|&\w++=)[&<][^\s&<]*+)*+)")
#: How a name ends that is given a value, and is not just a word of the sentence.
ASSIGNED = r"([=:>]\s*|[\"'`])$"
#: Signs behind a value without quotes that belong to the sentence.
CLOSING = r"(?<![,;.:)\]}\"'`])[,;.:)\]}\"'`]++$"

#: Words that stand before harmless codes.
HARMLESS_NAMES = r"(?i)(isbn|issn|doi|version|https?|www|order|figure|article|model|serial)\W*$"
KNOWN_FORMATS = (r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_\w{20,}|sk-\w{20,}|[0-9a-f]{16,}"
                 r"|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,3}[0-9]{6,9}[A-Z]?)$")
#: What words of a sentence look like, and not most secrets.
PLAIN_WORD = r"^\p{L}?[\p{Ll}\p{Lo}'’-]{0,15}$"


def spans(text: Column, pattern: str) -> Column:
    """Leftmost matches as an array of ``start, end, value, before`` in code points, end exclusive.

    ``before`` holds up to 48 characters in front of the match.
    """
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.lit(None).cast("array<struct<start:int,end:int,value:string,before:string>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array().cast(
        "array<struct<start:int,end:int,value:string,before:string>>")).alias("found"))

    def step(acc: Column, part: Column) -> Column:
        first = acc["at"] + F.length(part["gap"])
        last = first + F.length(part["value"])
        return F.struct(last.alias("at"), F.array_append(acc["found"], F.struct(
            first.alias("start"), last.alias("end"), part["value"].alias("value"),
            F.right(part["gap"], F.lit(48)).alias("before"))).alias("found"))

    return F.aggregate(F.filter(parts, lambda p: p["value"].isNotNull()), start, step, lambda acc: acc["found"])


def candidates(text: Column) -> Column:
    """Everything that may be a secret, like ``spans``: long runs with a digit, and values after a name."""
    def value_of(s: Column) -> Column:
        before = F.regexp_extract(s["value"], "^" + NAME + LINK, 0)
        value = F.substring(s["value"], F.length(before) + 1, F.length(s["value"]))
        value = F.when(before.rlike("[\"'`]$"), value).otherwise(F.regexp_replace(value, CLOSING, ""))
        start = s["start"] + F.length(before)
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
                        before.alias("before"))

    named = F.when(text.rlike(NAME), F.transform(spans(text, NAME + LINK + VALUE), value_of))
    # Values that are such a run as a whole are found as one already.
    other = F.filter(named, lambda s: (s["value"] != "") & ~s["value"].rlike(f"^{SECRET}$"))
    runs = spans(text, SECRET)
    return F.when(F.size(other) > 0, F.concat(runs, other)).otherwise(runs)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether 13 to 19 digits pass the checksum of payment cards."""
    digits = F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), F.lit(0))
    # Every second digit from the right counts twice, less nine if that has two digits.
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    total = F.aggregate(worth, F.lit(0), lambda a, b: a + b)
    return F.length(_digits(value)).between(13, 19) & (total % 10 == 0)


CHECKS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    # kind: (a character without which no match exists, pattern, check)
    "email": ("@", EMAIL, lambda v: F.lit(True)),
    "ip": (".", IP, lambda v: v.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")),
    "card": ("", CARD, _luhn),
    "phone": ("+", PHONE, lambda v: F.length(_digits(v)).between(9, 15)),
}


def is_named(c: Column) -> Column:
    return c["before"].rlike(NAME + LINK + "$")


def votes(c: Column) -> dict[str, Column]:
    """What each labeler says of a candidate: 1 secret, -1 harmless, 0 nothing."""
    value, before = c["value"], c["before"]
    switches = F.regexp_count(value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]"))
    # After a name a value may be short, so any mixture counts there.
    shape = F.when(value.rlike(PLAIN_WORD), -1).when(value.rlike(r"[^\p{L}'’-]") & value.rlike("[^0-9]"), 1).otherwise(0)
    return {
        "format": F.when(value.rlike(KNOWN_FORMATS), 1).when(value.rlike("^[0-9+/_-]+$"), -1).otherwise(0),
        "gazetteer": F.when(is_named(c), F.when(
            value.rlike(PLAIN_WORD) & ~before.rlike(ASSIGNED), -1).otherwise(1)).when(before.rlike(HARMLESS_NAMES), -1).otherwise(0),
        "context": F.when(before.rlike("[=:]\\s*[\"']?$"), 1).when(before.rlike(r"[/.\w]$"), -1).when(
            is_named(c) & before.rlike(r"\w\s+$"), -1).otherwise(0),
        "shape": F.when(is_named(c), shape).when(switches >= 4, 1).when(switches <= 1, -1).otherwise(0),
    }


def features(c: Column) -> dict[str, Column]:
    """Small whole numbers that the final classifier sees."""
    value, before = c["value"], c["before"]
    size = F.length(value)
    return {
        "size": F.least(F.floor(size / 8), F.lit(6)).cast("int"),
        "digits": F.floor(F.length(_digits(value)) * 5 / size).cast("int"),
        "letters": F.when(value.rlike("^[0-9a-f]+$"), 0).when(value.rlike("^[0-9A-Z]+$"), 1).when(
            value.rlike("[+/_-]"), 2).otherwise(3),
        "switches": F.least(F.regexp_count(value, F.lit("[0-9][A-Za-z]")), F.lit(6)),
        "lead": F.when(before.rlike("[=:]\\s*[\"']?$"), 0).when(before.rlike(r"\s$"), 1).otherwise(2),
    }


def fit(texts: Column, docs: DataFrame) -> dict[str, dict[int, float]]:
    """Log-odds per feature value, and under ``prior`` of a candidate as such, from all texts."""
    found = docs.select(F.explode(candidates(texts)).alias("c"))
    names = [*(f"v_{k}" for k in votes(F.col("c"))), *(f"f_{k}" for k in features(F.col("c")))]
    counted = found.select(*(x.alias(n) for x, n in zip(
        [*votes(F.col("c")).values(), *features(F.col("c")).values()], names))).groupBy(names).count()
    rows = [(tuple(r[n] for n in names if n[0] == "v"), tuple(r[n] for n in names if n[0] == "f"), r["count"])
            for r in sorted(counted.collect())]
    return train(rows, list(features(F.col("c"))), list(votes(F.col("c"))))


def train(rows: list[tuple[tuple, tuple, int]], names: list[str], labelers: list[str] | None = None,
          rounds: int = 50) -> dict[str, dict[int, float]]:
    """Soft labels from votes by expectation-maximisation, then naive Bayes on the features.

    ``rows`` hold votes, features and a count. Reliabilities start from the majority vote and are
    smoothed towards a labeler that is right in three of four votes. The log-odds of the votes of
    ``labelers`` are returned beside those of the features, with 0 for a labeler that says nothing.
    """
    truth = [1 / (1 + exp(-2 * sum(v))) for v, _, _ in rows]
    worth: list[dict[int, float]] = [{} for _ in labelers or ()]
    for _ in range(rounds):
        total = sum(n for _, _, n in rows)
        prior = (sum(t * n for t, (_, _, n) in zip(truth, rows)) + 1) / (total + 2)
        odds = [log(prior / (1 - prior))] * len(rows)
        for k in range(len(rows[0][0]) if rows else 0):
            share = {}
            for label in (1, -1):
                seen = {v: 3.0 if v == label else 1.0 for v in (1, 0, -1)}
                for t, (v, _, n) in zip(truth, rows):
                    seen[v[k]] += n * (t if label == 1 else 1 - t)
                share[label] = {v: n / sum(seen.values()) for v, n in seen.items()}
            if labelers:
                # A vote for a secret never speaks against one, nor the other way round.
                worth[k] = {v: v * max(0.0, v * log(share[1][v] / share[-1][v])) for v in (1, -1)}
            odds = [o + log(share[1][v[k]] / share[-1][v[k]]) for o, (v, _, _) in zip(odds, rows)]
        truth = [1 / (1 + exp(-max(-30.0, min(30.0, o)))) for o in odds]
    yes = sum(t * n for t, (_, _, n) in zip(truth, rows)) + 1
    no = sum((1 - t) * n for t, (_, _, n) in zip(truth, rows)) + 1
    model = {"prior": {0: log(yes / no)}}
    model |= dict(zip(labelers or (), worth))
    for k, name in enumerate(names):
        seen: dict[int, list[float]] = {}
        for t, (_, f, n) in zip(truth, rows):
            pair = seen.setdefault(f[k], [0.5, 0.5])
            pair[0] += t * n
            pair[1] += (1 - t) * n
        model[name] = {v: log(a / yes) - log(b / no) for v, (a, b) in seen.items()}
    return model


def _is_secret(c: Column, model: dict[str, dict[int, float]]) -> Column:
    def score(parts: dict[str, Column]) -> Column:
        return sum((F.when(value == seen, odds).otherwise(0.0) for name, value in parts.items()
                    for seen, odds in model[name].items()), F.lit(model["prior"][0]))

    return F.when(is_named(c), score(votes(c)) > 0).otherwise(score(features(c)) > 0)


def _joined(found: Column) -> Column:
    """Spans in order of position, overlapping ones as one."""
    kind = "array<struct<start:int,end:int>>"
    parts = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def step(acc: Column, s: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        return F.when((F.size(acc) > 0) & (s["start"] < last["end"]), F.array_append(
            F.slice(acc, 1, F.size(acc) - 1), F.struct(last["start"].alias("start"), F.greatest(
                last["end"], s["end"]).alias("end")))).otherwise(F.array_append(acc, s))

    return F.when(F.size(found) < 2, parts).otherwise(F.aggregate(parts, F.array().cast(kind), step))


def personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find personal data in every row of ``docs``; one output row per input row, in place.

    Returns ``row`` (the input row as a struct, so that no input column can clash) and ``found``,
    an array of ``kind, start, end`` in the order of ``KINDS``, then of position. Offsets count
    code points, ends are exclusive, spans of different kinds may overlap.

    * a null or empty text has no spans; repeated rows are treated alike;
    * an empty table gives an empty result;
    * the classifier is fitted on the candidates of all rows, equal rows giving equal results.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    model = fit(text, docs)
    out = docs.select(F.struct("*").alias("row"), text.alias("text"))
    for kind, (sign, pattern, check) in CHECKS.items():
        out = out.withColumn(kind, F.when(F.col("text").contains(sign), spans(F.col("text"), pattern)))
        out = out.withColumn(kind, _passing(kind, check))
    out = out.withColumn("secret", F.filter(candidates(F.col("text")), lambda s: _is_secret(s, model)))
    out = out.withColumn("secret", _joined(F.col("secret")))
    return out.select("row", F.concat(*map(_tagged, KINDS)).alias("found"))


def _passing(kind: str, check: Callable[[Column], Column]) -> Column:
    return F.filter(kind, lambda s: check(s["value"]))


def _tagged(kind: str) -> Column:
    """The spans in column ``kind`` with their kind; none if the column is null."""
    tagged = F.transform(kind, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return F.coalesce(tagged, F.array().cast("array<struct<kind:string,start:int,end:int>>"))


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def as_list(found: Column, kinds: Iterable[str] = KINDS) -> Column:
    """Spans of the given kinds as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(F.filter(found, lambda s: s["kind"].isin(*kinds)), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, found: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlaps are masked once."""
    in_order = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(fresh, F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("<"), s["kind"], F.lit(">"))
        ).otherwise(acc["out"]).alias("out"))

    return F.when(F.size(found) == 0, text).otherwise(F.aggregate(in_order, start, step, lambda acc: F.concat(
        acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))))
