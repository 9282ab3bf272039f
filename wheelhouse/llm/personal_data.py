"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Well-formed ones are found by their format.  For others, generous patterns
propose overlapping spans, and boosted trees judge each by its format and its
surroundings; per kind, the threshold is the lowest one that held-out examples
show to be precise.
"""

from __future__ import annotations

import hashlib
import re
from itertools import batched
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelhouse.llm.boosting import Tree, boost, probability
from wheelhouse.llm.word_ids import steps
from wheelhouse.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Spans worth a second look: addresses spelt out, and numbers in groups.
SPELT = re.compile(r"[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z][\w-]{1,62}){1,4}", re.ASCII)
SPOKEN = re.compile(r"\b[\w.+-]{1,64} at [\w-]{1,64}(?: dot [A-Za-z][\w-]{1,62}){1,4}", re.ASCII)
GROUP = re.compile(r"[0-9]{1,19}+")
JOINT = re.compile(r"[\x20().-]{1,2}")
#: What follows a span that ends inside a number.
CUT = re.compile(r"[.-][0-9]")
CUES = {
    "email": re.compile(r"(?i)e-?mail|contact|write|reach"),
    "card": re.compile(r"(?i)card|visa|account|payment"),
    "phone": re.compile(r"(?i)phone|\btel|\bcall|mobile|\bfax|\bcell|\bring\b|my number|whatsapp"),
}
#: Words before numbers of other kinds.
OTHER = re.compile(r"(?i)order|invoice|serial|version|part|ticket|isbn|item|page|\bid\b|\bref|total|code")
#: Common ends of spelt-out addresses.
DOMAIN_END = re.compile(r"\b(?:com|org|net|edu|gov|info|io|ca|uk|de|fr|es|it|nl)$")
#: Characters before a span that count as its surroundings.
BEFORE = 24
SAMPLE = 150
#: Spans judged at a time.
RATED = 10_000
PRECISION = 0.99
Span = tuple[int, int, int]  # start, kind by its place in KINDS, end


def luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each "@" is looked at once, however long the words around it."""
    done = 0
    while (at := text.find("@", done)) >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done


def well_formed(text: str) -> list[Span]:
    """Spans that their format alone shows to be personal data, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            if 14 <= len(digits := only_digits(m[0])) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 10 <= len(only_digits(m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def numbers(text: str) -> Iterator[Span]:
    """Every run of neighbouring digit groups with as many digits as a card or phone number.

    Numbers that stand side by side form one chain of groups, so runs start at
    each group; the most digits a number has bound how far they reach.
    """
    groups = [m.span() for m in GROUP.finditer(text)]
    for i, (start, _) in enumerate(groups):
        n, before = 0, None
        start -= text[start - 1 : start] == "("
        for a, b in groups[i : i + 19]:
            n += b - a
            if n > 19 or (before is not None and not JOINT.fullmatch(text, before, a)):
                break
            before = b
            if n >= 13:
                yield start, 2, b
            if 7 <= n <= 15:
                yield start, 3, b


def proposals(text: str) -> Iterator[Span]:
    """Overlapping spans that may be personal data."""
    if "@" in text or "(at)" in text or "[at]" in text:
        yield from ((m.start(), 0, m.end()) for m in SPELT.finditer(text))
    if " dot " in text:
        yield from ((m.start(), 0, m.end()) for m in SPOKEN.finditer(text))
    if DIGIT.search(text):
        yield from numbers(text)


def features(text: str, span: Span) -> list[float]:
    """Format of a span and what stands around it."""
    start, kind, end = span
    inside, before, after = text[start:end], text[max(0, start - BEFORE) : start], text[end : end + 1]
    digits, groups = only_digits(inside), re.findall(r"[0-9]+", inside)
    cue = CUES.get(KINDS[kind])
    return [
        len(digits), len(groups), max(map(len, groups), default=0), len(groups[-1]) if groups else 0, len(groups[0]) if groups else 0,
        inside.count("("), inside.count("."), inside.count("-"), inside.count(" "), float(len(digits) > 1 and luhn(digits)),
        float(bool(cue and cue.search(before))), float(before[-1:].isalnum() or before[-1:] in tuple("+-./$=\"'")),
        float(after.isalnum() or after in tuple("%/=\"'")), float("@" in inside), float("at)" in inside or "at]" in inside),
        len(groups[1]) if len(groups) > 1 else 0, float(bool(CUT.match(text, end))), float(bool(CUT.match(text[max(0, start - 2) : start][::-1]))),
        float(digits[:1] == "0"), float(bool(OTHER.search(before))), float(" dot " in inside), float(bool(DOMAIN_END.search(inside))),
    ]


#: Spellings to learn from, by kind: "#" is any digit, "~" one from 2 to 9.
#: Plain ones are personal wherever they stand, cued ones only after a word that announces them.
PLAIN = {
    0: ("user## (at) mail# (dot) com", "user##@ mail#.org", "j.user## [at] host# [dot] net", "user## at mail# dot com", "some.user at host dot co dot uk", "somebody at host dot org"),
    3: ("(~##) ###-####", "~##-###-####", "~##.###.####", "0## #### ####", "0#### ######", "1-~##-###-####"),
}
CUED = {
    0: ("user## [at] mail#.org",),
    2: ("card",),
    3: ("~## ### ####", "~#########", "0# ## ## ## ##", "0#########", "~###-####", "0### ### ###"),
}
#: Numbers and words that look alike but are not personal.
HARMLESS = {
    0: ("user## @ ##.x#", "look at this dot here", "stop at every dot on"),
    2: ("################", "####.####.####.####", "#### #### #### ####"),
    3: ("20##-0~-1#", "1#.0~.20##", "###.#####", "#.##.####", "#### ####", "### ### ###", "20## 20##", "#######", "##########", "############", "~## ### ####"),
}
ANNOUNCED = {0: ("email ", "write to "), 2: ("card ", "visa: "), 3: ("phone ", "Tel: ", "call ", "my number is ", "mobile ", "fax: ")}
OTHERWISE = ("", "", "order number ", "invoice ", "serial ", "id ", "total ")


def examples(texts: list[str], rng: np.random.Generator) -> Iterator[tuple[str, Span, int]]:
    """Texts with one span put in, and whether it is personal.

    Some of the numbers also stand side by side, where runs that cut one or join
    two are not personal.  Each text gives equally many examples of a kind."""
    digit = lambda m: str(rng.integers(2 if m[0] == "~" else 0, 10))
    pick = lambda of: of[int(rng.integers(len(of)))]

    def made(form: str) -> str:
        if form != "card":
            return re.sub("[#~]", digit, form)
        digits = re.sub("#", digit, "#" * 15)
        card = next(digits + str(d) for d in range(10) if luhn(digits + str(d)))
        return ".".join(card[i : i + 4] for i in range(0, 16, 4))

    for text in texts:
        gap = text.find(" ", int(rng.integers(0, max(1, len(text)))))
        head, tail = text[max(0, gap + 1 - BEFORE) : gap + 1], text[gap + 1 : gap + 1 + BEFORE]
        for kind, announced in ANNOUNCED.items():
            plain, cued = PLAIN.get(kind, ()), CUED[kind]
            forms = [(f, pick(("", *announced)), 1) for f in plain] + [(f, pick(announced), 1) for f in cued]
            for form, cue, good in forms + [(f, pick(OTHERWISE), 0) for f in HARMLESS[kind]]:
                span, start = made(form), len(head) + len(cue)
                yield head + cue + span + " " + tail, (start, kind, start + len(span)), good
        line, personal = head, set()
        for _ in range(3):
            forms, cues, good = pick(((PLAIN, ("",), 1), (CUED, ANNOUNCED[3], 1), (HARMLESS, ("",), 0)))
            line += pick(cues)
            span = made(pick(forms[3]))
            personal |= {(len(line), 3, len(line) + len(span))} if good else set()
            line += span + " "
        yield from ((line + tail, span, int(span in personal)) for span in numbers(line))


@dataclass
class Judge:
    trees: dict[int, list[Tree]]
    thresholds: dict[int, float]

    def accepted(self, text: str, taken: list[Span]) -> list[Span]:
        """Proposed spans that pass their kind's threshold, likeliest first where they overlap; none touches ``taken``."""
        used, rated = bytearray(len(text)), []
        for a, _, b in taken:
            used[a:b] = b"\1" * (b - a)
        free = (span for span in proposals(text) if span[1] in self.trees and used.find(1, span[0], span[2]) < 0)
        for some in batched(free, RATED):
            for kind in {span[1] for span in some}:
                spans = [span for span in some if span[1] == kind]
                p = probability(self.trees[kind], np.array([features(text, span) for span in spans]))
                rated += [(-q, span) for q, span in zip(p.tolist(), spans) if q >= self.thresholds[kind]]
        kept: list[Span] = []
        for _, (a, kind, b) in sorted(rated):
            if used.find(1, a, b) < 0:
                used[a:b] = b"\1" * (b - a)
                kept.append((a, kind, b))
        return kept


def train(texts: list[str], seed: int = 5) -> Judge:
    """Trees per kind from examples set into ``texts``; a third is held out for the thresholds."""
    judge, rows = Judge({}, {}), list(examples(texts, np.random.default_rng(seed)))
    for kind in sorted({span[1] for _, span, _ in rows}):
        x, label = (np.array(c, float) for c in zip(*((features(t, s), good) for t, s, good in rows if s[1] == kind)))
        out = np.arange(len(x)) // 15 % 3 == 0
        if out.all():
            continue
        judge.trees[kind] = boost(x[~out], label[~out])
        p = probability(judge.trees[kind], x[out])
        order = np.argsort(-p, kind="stable")
        precise = np.flatnonzero(np.cumsum(label[out][order]) >= PRECISION * np.arange(1, len(p) + 1))
        judge.thresholds[kind] = max(0.5, float(p[order][precise[-1]])) if len(precise) else 2.0
    return judge


def learn(docs: DataFrame, sample: int = SAMPLE) -> Judge:
    """Judge trained on snippets of up to ``sample`` documents, into which examples are set.

    Documents are drawn by hash, so their order does not matter, and the driver
    gets 200 characters of each.
    """
    drawn = F.xxhash64("doc_id", "text")
    start = F.pmod(drawn, F.greatest(F.length("text") - 200, F.lit(1))).cast("int") + 1
    rows = docs.where("text IS NOT NULL").select(drawn.alias("drawn"), F.substring("text", start, F.lit(200)).alias("part"))
    return train(sorted(part for _, part in rows.orderBy("drawn", "part").limit(sample).collect()))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find(docs: DataFrame, judge: Judge) -> DataFrame:
    """doc_id, a count per kind of well-formed spans, their digest ``base_sha256``, and all ``spans``.

    Spans are kind:start:end in code points, end exclusive, in order.  Null
    and empty texts have none.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(judge)
    counts = [f"n_{kind}" for kind in KINDS]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            texts = [t or "" for t in part["text"].to_pylist()]
            base = [well_formed(t) for t in texts]
            columns = [pa.array([sum(s[1] == k for s in b) for b in base], pa.int64()) for k in range(len(KINDS))]
            digest = pa.array([hashlib.sha256(written(b).encode()).hexdigest() for b in base], pa.string())
            every = pa.array([written(sorted(b + shared.value.accepted(t, b))) for t, b in zip(texts, base)], pa.string())
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns, digest, every], ["doc_id", *counts, "base_sha256", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(search, f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every stored document."""
    docs = read_table(spark, folder, "documents")
    return find(docs, learn(docs))
