"""Personal data in texts: validated spans, and further ones that boosted trees recognise.

Four patterns with checks (e-mail and IP addresses, payment cards, phone numbers) give the base spans.
A second, loose pattern proposes number-like spans, overlapping ones included, such as the national part of
an international phone number. Boosted trees learn from their format and context which of them lie in
base spans, so they recognise the same kind of number elsewhere, written without what the base pattern
asks for. What they are told apart from are proposals that are clearly something else: glued to letters, failing
the checks, dates and amounts, or named as another number. Well-formed numbers outside base spans may be personal
data themselves, so they count for neither side, however common they are. A proposal is added if it is likelier
than not and its score reaches a threshold calibrated on documents not trained on.

All work on texts is done by built-in functions. The trees are learned from counts per combination
of features, and are applied as one SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Rounds of boosting, their step, and the least share of base spans among accepted proposals that are clear either way.
ROUNDS, RATE, PRECISION = 20, 0.5, 0.99

# A sign that no pattern matches stands for separators next to each other and for dots that join no
# names, so that runs of one character class suffice and long texts need no backtracking.
_MARK, _OTHER = "\x01", "\x02"
_LOOSE_SEPARATOR = r"[\x20-](?=[\x20-])|(?<=[\x20-])[\x20-]"
_LOOSE_DOT = r"\.(?![A-Za-z0-9-])|(?<![A-Za-z0-9-])\."
_EMAIL = (r"(?:(?<![A-Za-z0-9._%+\x01-])|\G)[A-Za-z0-9._%+\x01-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9][0-9\x20-]*[0-9]"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Number-like text with the letter after it if there is one: in full, from an area code on, and without blanks.
_PROPOSALS = (r"[(]?[0-9][0-9().\x20-]{6,}[0-9][A-Za-z]?",
              r"[(][0-9]{2,5}[)]\x20?[0-9]{2,5}[.\x20-]?[0-9]{2,5}[A-Za-z]?",
              r"[0-9][0-9.-]{6,}[0-9][A-Za-z]?")
_HINT = r"(?i)(?:phone|tel|call|mobile|fax|card|visa|account|contact)[^A-Za-z]*$"
#: Telephone numbers as they are grouped within a country, or in brackets anywhere in a longer span.
_WELL_FORMED = (r"^(?:[0-9]{1,3}[\x20.-])?[0-9]{2,5}(?:[\x20.-][0-9]{2,5}){1,4}$"
                r"|[(][0-9]{2,5}[)]\x20?[0-9]{2,5}[.\x20-]?[0-9]{2,5}(?![0-9A-Za-z])")
_YEAR = "(?:1[5-9]|20)[0-9]{2}"
#: Dates, spans of years, decimal numbers and amounts grouped by thousands.
_OTHER_NUMBER = (rf"(?<![0-9]){_YEAR}(?:-{_YEAR}|[.-][01]?[0-9][.-][0-3]?[0-9])(?![0-9])"
                 rf"|(?<![0-9])[0-3]?[0-9][.-][01]?[0-9][.-]{_YEAR}(?![0-9])"
                 r"|^[0-9]+\.[0-9]+$|^[0-9]{1,3}(?:\.[0-9]{3})+$|^[0-9]{1,2}(?:\x20[0-9]{3})+$")
_OTHER_HINT = (r"(?i)\b(?:isbn|issn|ean|doi|sku|version|invoice|serial|(?:invoice|serial|order|part|item|model|case)"
               r"\x20(?:no|number|id))[^A-Za-z]*$|[$€£]\x20?$")

FEATURES = ("digits", "dots", "dashes", "blanks", "brackets", "glued", "hinted", "checked")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _located(text: Column, pattern: str) -> Column:
    """All matches from left to right, with their place in code points and the text before each."""
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda found, before: F.struct(found.alias("found"), before.alias("before")))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        return F.struct((start + F.coalesce(F.length(pair["found"]), F.lit(0))).alias("at"),
                        F.concat(done["starts"], start.cast("string"), F.lit(" ")).alias("starts"))

    # running totals grow as a string: appending to an array would copy all its elements each time
    starts = F.split(F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")), step,
                                 lambda done: done["starts"]), " ")

    def span(pair: Column, start: Column) -> Column:
        start = start.try_cast("int")
        return F.struct(start.alias("start"), (start + F.length(pair["found"])).alias("end"), pair["found"].alias("found"),
                        F.right(pair["before"], F.lit(20)).alias("before"))

    return F.filter(F.zip_with(pairs, starts, span), lambda s: s["found"].isNotNull())  # the rest follows the last match


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    return F.aggregate(places, F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def _card(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(12, 19) & _luhn(digits)


def _base_spans(text: Column) -> dict[str, Column]:
    """For each kind, its checked spans; texts that cannot hold one skip the search."""
    clean = F.translate(text, _MARK, _OTHER)
    found = {
        "email": (text.contains("@"), F.regexp_replace(clean, _LOOSE_DOT, _MARK), _EMAIL, lambda s: F.lit(True)),
        "ip": (text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), text, _IP,
               lambda s: s["found"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": (text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), F.regexp_replace(clean, _LOOSE_SEPARATOR, _MARK), _CARD,
                 lambda s: _card(s["found"])),
        "phone": (text.contains("+"), text, _PHONE, lambda s: F.length(_digits(s["found"])).between(9, 15)),
    }
    spans = "array<struct<start:int,kind:int,end:int>>"

    def marked(kind: str) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"], F.lit(KINDS.index(kind)), s["end"])

    return {kind: F.when(possible, F.transform(F.filter(_located(searched, pattern), valid), marked(kind)).cast(spans))
            .otherwise(F.array().cast(spans))
            for kind, (possible, searched, pattern, valid) in found.items()}


def _proposals(text: Column) -> Column:
    """Number-like spans with the features that the trees use, and whether they are well-formed numbers."""
    def features(span: Column) -> Column:
        found, digits = span["found"], _digits(span["found"])
        count = lambda signs: F.least(F.length(found) - F.length(F.translate(found, signs, "")), F.lit(4))
        glued = found.rlike("[A-Za-z]$")
        joined, hinted, checked = glued | span["before"].rlike("[A-Za-z0-9]$"), span["before"].rlike(_HINT), _card(found)
        values = (F.least(F.length(digits), F.lit(20)), count("."), count("-"), count(" "), count("()"),
                  joined.cast("int"), hinted.cast("int"), checked.cast("int"))
        grouped = found.rlike(_WELL_FORMED) & (F.length(digits).between(7, 15) | found.contains("("))
        well_formed = ~joined & (checked | grouped | hinted & found.rlike("^[0-9]{9,15}$")) & ~(
            found.rlike(_OTHER_NUMBER) | span["before"].rlike(_OTHER_HINT))
        kind = F.when(count(".") == 3, 1).when((F.length(digits) >= 12) & (count("()") == 0), 2).otherwise(3)
        return F.struct(span["start"].alias("start"), kind.alias("kind"), (span["end"] - glued.cast("int")).alias("end"),
                        *[v.alias(name) for name, v in zip(FEATURES, values)], well_formed.alias("well_formed"))

    none = F.array().cast("array<struct<start:int,kind:int,end:int," + ",".join(f"{f}:int" for f in FEATURES)
                            + ",well_formed:boolean>>")
    found = F.array_distinct(F.concat(*[F.transform(_located(text, pattern), features) for pattern in _PROPOSALS]))
    return F.when(text.rlike(r"[0-9][0-9().\x20-]{6}"), found).otherwise(none)


def _best_split(x: np.ndarray, rest: np.ndarray, n: np.ndarray) -> tuple[int, int] | None:
    """The feature and value that best part rows whose residual sums and counts are given."""
    best, choice = rest.sum() ** 2 / max(n.sum(), 1e-9) + 1e-6, None
    for feature in range(x.shape[1]):
        for value in np.unique(x[:, feature])[:-1]:
            low = x[:, feature] <= value
            gain = sum(rest[side].sum() ** 2 / max(n[side].sum(), 1e-9) for side in (low, ~low))
            if gain > best:
                best, choice = gain, (feature, int(value))
    return choice


def boosted_trees(x: np.ndarray, n: np.ndarray, positive: np.ndarray, depth: int = 2) -> list:
    """Trees whose summed leaves are the log-odds of a positive, from counts per row of features.

    A tree is a leaf's value, or (feature, value, tree up to that value, tree above it).
    """
    score = np.zeros(len(x))

    def grow(rows: np.ndarray, level: int):
        p = 1 / (1 + np.exp(-score[rows]))
        rest, weight = positive[rows] - n[rows] * p, n[rows] * p * (1 - p)
        split = _best_split(x[rows], rest, weight) if level else None
        if split is None:
            value = float(np.clip(RATE * rest.sum() / (weight.sum() + 1), -4, 4))
            update[rows] = value
            return value
        low = x[rows, split[0]] <= split[1]
        return (*split, grow(rows[low], level - 1), grow(rows[~low], level - 1))

    trees = []
    for _ in range(ROUNDS):
        update = np.zeros(len(x))
        trees.append(grow(np.arange(len(x)), depth))
        score += update
    return trees


def tree_value(tree, row) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def _tree_column(tree, span: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(tree)
    return F.when(span[FEATURES[tree[0]]] <= tree[1], _tree_column(tree[2], span)).otherwise(_tree_column(tree[3], span))


def fit_proposals(docs: DataFrame) -> tuple[list, float]:
    """Trees and the score from which a proposal is accepted, learned from all texts.

    Well-formed numbers outside base spans are left out. What is collected has a row per combination of features. Each
    half of the texts is scored by trees that learned from the other half, and the threshold rests on these scores of all
    proposals: it is the lowest one above which nearly all are base spans. So few examples keep scores low, but no number of
    them is needed. The threshold is infinite where nothing speaks for any proposal.
    """
    spans = docs.select("text", *[c.alias(kind) for kind, c in _base_spans(F.col("text")).items()],
                        F.explode(_proposals(F.col("text"))).alias("p"))
    inside = F.exists(F.concat(*KINDS), lambda s: (s["start"] < F.col("p.end")) & (F.col("p.start") < s["end"]))
    counts = (spans.select(F.expr("pmod(xxhash64(text), 2)").alias("part"), *[F.col(f"p.{f}").alias(f) for f in FEATURES],
                           inside.cast("int").alias("positive"), F.col("p.well_formed").alias("well_formed"))
              .where("positive = 1 OR NOT well_formed")
              .groupBy("part", *FEATURES).agg(F.count("*").alias("n"), F.sum("positive").alias("positive")).collect())
    table = np.array(sorted(tuple(r) for r in counts), np.float64).reshape(-1, len(FEATURES) + 3)
    features, n, positive = table[:, 1:-2], table[:, -2], table[:, -1]
    scores = np.zeros(len(table))
    for part in (0, 1):
        rest, own = table[:, 0] != part, table[:, 0] == part
        trees = boosted_trees(features[rest], n[rest], positive[rest]) if rest.any() else []
        scores[own] = [sum(tree_value(t, row) for t in trees) for row in features[own]]
    threshold = np.inf
    for score in np.unique(scores[scores > 0])[::-1]:
        above = scores >= score
        if positive[above].sum() < PRECISION * n[above].sum():
            break
        threshold = score
    return boosted_trees(features, n, positive) if np.isfinite(threshold) else [], float(threshold)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row of docs with base_spans and all_spans: arrays of start, kind and end, in order.

    Places count code points, the end is exclusive, and kind is a position in KINDS. Within a kind,
    base spans are the leftmost matches that do not overlap. All spans are the base spans and the
    accepted proposals that overlap none of them. Null and empty texts have none. Columns of the two
    names are replaced, all others stay.
    """
    docs = docs.drop("base_spans", "all_spans")
    trees, threshold = fit_proposals(docs)
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("base_spans", F.array_sort(F.concat(*_base_spans(text).values())))
    if not np.isfinite(threshold):
        return found.withColumn("all_spans", F.col("base_spans"))

    def accepted(span: Column) -> Column:
        return sum((_tree_column(t, span) for t in trees), F.lit(0.0)) >= threshold - 1e-9

    added = F.transform(F.filter(_proposals(text), accepted), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    free = F.filter(added, lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.withColumn("all_spans", F.array_sort(F.concat("base_spans", free)))


def of_kind(kind: str) -> Callable[[Column], Column]:
    """The test whether a span is of this kind."""
    return lambda span: span["kind"] == KINDS.index(kind)


def spans_text(spans: Column | str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(found: DataFrame) -> DataFrame:
    """The rows of find_personal_data with each span of text replaced by its kind in brackets.

    Spans that overlap are replaced together, under the first one's kind. Null texts stay null.
    """
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(
            s["start"] >= done["at"], F.concat(done["parts"], F.array(before, F.get(names, s["kind"])))
        ).otherwise(done["parts"]).alias("parts"))

    def end(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text")))

    return found.withColumn("text", F.when(F.size("all_spans") > 0, F.aggregate("all_spans", start, step, end)).otherwise(
        F.col("text"))).drop("base_spans", "all_spans")
