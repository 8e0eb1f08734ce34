"""Find secrets in documents and remove false positives with a random forest.

Two patterns propose values: whatever is assigned to a name such as ``password`` or
``api_key``, of any length and with any characters, and elsewhere every token of 16 or more
characters that mixes letters and digits.  That finds passwords, keys and access tokens, but
also identifiers, addresses and numbers.  A random forest trained on
labelled findings judges each proposal by its length, how its characters change from one
kind to another, how much of it consists of common words, the document's path or source,
and the words around it.

The common words are those counted most often over all documents.  The forest learns from at
most ``MAX_LABELLED`` labelled findings; every proposal in every document is judged.

Defined results
---------------
* A null text has no findings; a null path is a value of its own.
* Findings of one document are told apart by ``begin``, so repeated secrets are all reported.
* Rows that share an id are searched one by one.
* Without labels of both kinds nothing can be ruled out, and every proposal scores 1.
* An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.llm.vocabulary import word_counts

MAX_LABELLED = 20_000
COMMON_WORDS = 5_000
BUCKETS = 16

# Token characters with at least one digit and one letter.  An equals sign only pads the end
# of a token: elsewhere it parts a name from its value.
_TOKEN = re.compile(r"(?<![\w+/.@-])(?=[\w+/.@-]*\d)(?=[\w+/.@-]*[A-Za-z])[\w+/.@-]{13,}(?:={1,3}(?![\w+/.@=-]))?", re.ASCII)
_TOKEN_LENGTH = 16
# A credential-like name and the value assigned to it: quoted, or up to the next space, quote
# or parameter of a link.
_ASSIGNED = re.compile(
    r"""(?:passw(?:or)?d|passphrase|passcode|pwd|secret|token|credential|auth|key)[\w.-]{0,40}["'\]]{0,2}"""
    r"""[ \t]{0,8}(?:=>|:=|[=:])[ \t]{0,8}"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)+)"|'(?P<single>(?:[^'\\\n]|\\.)+)'|(?P<bare>(?:(?!&[\w.-]+=)[^\s"'])+))""",
    re.IGNORECASE,
)
_WORD = re.compile(r"[^\W\d_]+")
_NEAR = 48

_NUMBERS = [
    "length", "changes", "digits", "upper", "marks", "hexadecimal", "entropy", "coverage", "assigned", "quoted",
]
_HASHED = ["path_bucket", "before_bucket", "after_bucket"]


def proposed_spans(text: str) -> list[tuple[int, int]]:
    """Where the proposed values of a text begin and end, in order."""
    spans = []
    for match in _ASSIGNED.finditer(text):
        begin, end = match.span(match.lastgroup)
        if match.lastgroup == "bare":
            end = begin + len(text[begin:end].rstrip(",;)") or text[begin:end])
        spans.append((begin, end))
    assigned, at = len(spans), 0
    for match in _TOKEN.finditer(text):
        begin, end = match.span()
        while at < assigned and spans[at][1] <= begin:
            at += 1
        # A token in an assigned value is part of that value.
        if end - begin >= _TOKEN_LENGTH and (at == assigned or end <= spans[at][0]):
            spans.append((begin, end))
    return sorted(spans)


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def _coverage(value: str, common: frozenset[str]) -> float:
    """Share of the characters that lie in common words, found greedily from the left."""
    covered = 0
    for run in _WORD.findall(value.lower()):
        at = 0
        while at < len(run):
            end = next((e for e in range(min(len(run), at + 12), at + 2, -1) if run[at:e] in common), at)
            covered += end - at
            at = max(end, at + 1)
    return covered / len(value)


def _described(value: str, before: str, after: str, common: frozenset[str]) -> list[float]:
    kinds = [_kind(c) for c in value]
    size = len(value)
    counts = Counter(value)
    return [
        math.log(size),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        kinds.count(0) / size,
        kinds.count(2) / size,
        kinds.count(3) / size,
        float(all(c in "0123456789abcdefABCDEF" for c in value)),
        -sum(n / size * math.log2(n / size) for n in counts.values()),
        _coverage(value, common),
        float(bool(re.search(r"[=:]>?\s*[\"']?$", before))),
        float(before.endswith(('"', "'")) and after.startswith(('"', "'"))),
    ]


def common_words(texts: DataFrame, count: int = COMMON_WORDS) -> frozenset[str]:
    """The most frequent words of three letters or more in a one-column table of texts."""
    letters = word_counts(texts).where(F.col("word").rlike(r"^\p{L}{3,12}$"))
    top = letters.groupBy(F.lower("word").alias("word")).agg(F.sum("n").alias("n"))
    return frozenset(r["word"] for r in top.orderBy(F.desc("n"), "word").limit(count).collect())


def propose(
    docs: DataFrame, common: frozenset[str], id_col: str = "doc_id", text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """All proposals with what the forest looks at: ``doc_id``, ``begin``, ``end``, ``value``,
    ``name`` (the word before, in lower case) and the features."""
    chosen = docs.select(
        F.col(f"`{id_col}`").cast("bigint").alias("doc_id"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
        F.pmod(F.hash(F.coalesce(F.col(f"`{path_col}`").cast("string"), F.lit("\u0000"))), F.lit(BUCKETS)).alias("path"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, path in zip(*(batch.column(i) for i in range(3))):
                text = text.as_py() or ""
                for begin, end in proposed_spans(text):
                    value = text[begin:end]
                    before, after = text[max(0, begin - _NEAR) : begin], text[end : end + _NEAR]
                    words = _WORD.findall(before.lower())
                    follow = _WORD.search(after.lower())
                    near = words[-1] if words else "", follow.group() if follow else ""
                    numbers = _described(value, before, after, common)
                    found.append((doc_id.as_py(), begin, end, value, path.as_py(), *near, *numbers))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)

    names = ["doc_id", "begin", "end", "value", "path_bucket", "name", "next", *_NUMBERS]
    types = ["bigint", "bigint", "bigint", "string", "bigint", "string", "string", *["double"] * len(_NUMBERS)]
    found = chosen.mapInArrow(search, ", ".join(f"`{n}` {t}" for n, t in zip(names, types)))
    return found.withColumns(
        {
            "before_bucket": F.pmod(F.hash("name"), F.lit(BUCKETS)),
            "after_bucket": F.pmod(F.hash("next"), F.lit(BUCKETS)),
        }
    )


def train_filter(findings: DataFrame, trees: int = 20, depth: int = 6) -> PipelineModel | None:
    """Fit the forest to proposals with a ``label`` of 1 (secret) or 0; None without both kinds."""
    known = findings.where("label IN (0, 1)").withColumn("label", F.col("label").cast("double"))
    sample = known.orderBy(F.xxhash64("value", "doc_id", "begin")).limit(MAX_LABELLED)
    sample = stored(_encoded(sample), "labelled-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    names = [*_NUMBERS, *(f"{c}_{i}" for c in _HASHED for i in range(BUCKETS))]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11)
    return PipelineModel([assembler, forest.fit(assembler.transform(sample))])


def _encoded(findings: DataFrame) -> DataFrame:
    """Hashed words and paths as one 0-or-1 column per bucket."""
    return findings.withColumns(
        {f"{c}_{i}": (F.col(c) == i).cast("double") for c in _HASHED for i in range(BUCKETS)}
    )


def filter_findings(findings: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """Score every proposal: ``doc_id``, ``begin``, ``end``, ``value``, ``score``, ``is_secret``."""
    if model is None:
        scored = findings.withColumn("score", F.lit(1.0))
    else:
        scored = model.transform(_encoded(findings)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "begin", "end", "value", "score", (F.col("score") >= threshold).alias("is_secret"))
