"""Language of texts, from their letters and from what is known about where they stood.

Bayes' rule joins four kinds of evidence: how likely each language makes the text's runs
of three bytes, the language that the page declares, the country suffix of its address,
and how often its host, and the domain above it, publish each language.  A further
hypothesis, ``und``, holds all runs to be equally likely; it wins for texts in no
language that the model knows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm import flat
from encore.sources import store

BITS = 16
TRAINING_ROWS = 300
TRAINING_PARTS = 256
STEP_VALUES = 1 << 23  # likelihoods looked up at once
TEMPER = 0.2  # neighbouring runs overlap, so each counts as a part of an observation
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7
PRIOR_ROWS = 10.0
UNKNOWN = "und"
LEAST_PROBABILITY = 0.5

# Country suffixes of addresses whose country has one main language.
SUFFIX_LANGUAGE = {
    "de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "cl": "es", "pe": "es",
    "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl", "se": "sv", "dk": "da", "fi": "fi",
    "uk": "en", "us": "en", "au": "en", "nz": "en", "ie": "en", "ru": "ru", "ua": "uk", "tr": "tr",
    "gr": "el", "cz": "cs", "hu": "hu", "ro": "ro", "jp": "ja", "kr": "ko", "cn": "zh",
}


@dataclass(frozen=True)
class Model:
    """Log-likelihood of every hashed run of three bytes (rows) in every language (columns)."""

    languages: tuple[str, ...]
    runs: np.ndarray


def _runs(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashed run of three bytes from each byte on; those at a text's end are shorter."""
    low = flat.LOWER[data].astype(np.uint32)
    second, third = np.zeros_like(low), np.zeros_like(low)
    second[:-1], third[:-2] = low[1:], low[2:]
    last = ends[ends > 0] - 1
    second[last] = third[last] = third[last - 1] = 0
    runs = low | second << np.uint32(8) | third << np.uint32(16)
    return (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run stands in the texts of each language."""
    for batch in batches:
        for part in flat.slices(batch, "text"):
            data, ends = flat.texts(part.column(1))
            languages = part.column(0).dictionary_encode()
            of_byte = np.repeat(languages.indices.to_numpy().astype(np.int64), np.diff(ends, prepend=0))
            keys, n = np.unique(of_byte << BITS | _runs(data, ends), return_counts=True)
            names = languages.dictionary.take(pa.array(keys >> BITS))
            yield pa.RecordBatch.from_arrays([names, pa.array(keys & ((1 << BITS) - 1)), pa.array(n)], ["language", "run", "n"])


def train(documents: DataFrame, declared: str = "lang", rows: int = TRAINING_ROWS) -> Model:
    """Count runs of bytes in at most ``rows`` texts of each declared language.

    The texts are chosen by a hash of themselves, so copies count once each.
    """
    known = documents.select(_code(F.col(declared)).alias("language"), "text", F.xxhash64("text").alias("order"))
    known = known.where("language is not null and length(text) > 0")
    chosen = known.select("language", "order").distinct()
    # A language may hold most texts: its first ones are found in parts before they are compared.
    for group in (["language", F.pmod("order", F.lit(TRAINING_PARTS))], ["language"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("order"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= rows).drop("place")
    texts = known.join(F.broadcast(chosen), ["language", "order"]).groupBy("language", "order").agg(F.min("text").alias("text"))
    # Texts of a language meet before they are counted, or every task would send its own counts of the same runs.
    counts = texts.select("language", "text").repartition("language").mapInArrow(_counted, "language string, run long, n long")
    found = counts.groupBy("language", "run").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(found["language"]).to_pylist())
    column = pc.index_in(found["language"], pa.array(languages, pa.string())).to_numpy()
    run, n = found["run"].to_numpy(), found["n"].to_numpy()
    totals = np.bincount(column, n, len(languages) + 1) + 0.05 * (1 << BITS)
    runs = np.tile(np.log(0.05 / totals).astype(np.float32), (1 << BITS, 1))
    runs[run, column] = np.log((n + 0.05) / totals[column])
    return Model((*languages, UNKNOWN), runs)


def _code(declared: Column) -> Column:
    """The two- or three-letter code that a declaration such as ``en-US`` starts with."""
    code = F.regexp_extract(F.lower(declared), r"^\s*([a-z]{2,3})(?:[-_]|\s*$)", 1)
    return F.when(code != "", code)


def _likelihoods(column: pa.Array, model: Model) -> np.ndarray:
    """Tempered log-likelihood of every text (rows) in every language (columns)."""
    data, ends = flat.texts(column)
    starts = np.concatenate([[0], ends[:-1]])
    sums, some = np.zeros((len(column), len(model.languages))), ends > starts
    runs, step = _runs(data, ends), max(1, STEP_VALUES // len(model.languages))
    for a in range(0, len(data), step):
        inside = some & (starts < a + step) & (ends > a)
        sums[inside] += np.add.reduceat(model.runs[runs[a : a + step]], np.maximum(starts[inside] - a, 0), axis=0, dtype=np.float64)
    return TEMPER * sums


def _shares(logs: np.ndarray) -> np.ndarray:
    """Probabilities in proportion to the exponentials of each row."""
    powers = np.exp(logs - logs.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _summed(shares: DataFrame, key: str) -> DataFrame:
    """Sum of the arrays ``shares`` of each key, place by place, and of all their values as ``rows``."""
    sums = shares.select(key, F.posexplode("shares").alias("place", "share")).groupBy(key, "place").agg(F.sum("share").alias("share"))
    sums = sums.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("place", "share"))).alias("shares"), F.sum("share").alias("rows"))
    return sums.withColumn("shares", F.col("shares.share"))


def host_priors(hosts: DataFrame, model: Model) -> DataFrame:
    """``_prior``, the logarithm of how often each ``_host`` publishes each language, by the text alone.

    A host's shares lean on those of its domain, and a domain's on those of all texts,
    by the weight of PRIOR_ROWS texts.
    """
    sent = hosts.sparkSession.sparkContext.broadcast(model)

    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.slices(batch, "text", flat.STEP_BYTES // 2):
                shares, names = _shares(_likelihoods(part.column(0), sent.value)), part.column(1).dictionary_encode()
                sums = np.zeros((len(names.dictionary), shares.shape[1]))
                np.add.at(sums, names.indices.to_numpy(), shares)
                arrays = pa.ListArray.from_arrays(np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1], sums.ravel())
                yield pa.RecordBatch.from_arrays([names.dictionary, arrays], ["_host", "shares"])

    shares = hosts.select("text", "_host").mapInArrow(shared, "_host string, shares array<double>")
    hosts = store.materialize(_summed(shares, "_host"), "language-hosts")
    hosts = hosts.withColumn("domain", F.regexp_extract("_host", r"([^.]*\.)?[^.]*$", 0))
    total = np.full(len(model.languages), 1e-9)
    for place, share in hosts.select(F.posexplode("shares").alias("place", "share")).groupBy("place").agg(F.sum("share")).collect():
        total[place] += share
    domains = _summed(hosts.select("domain", "shares"), "domain").toDF("domain", "in_domain", "domain_rows")
    domain = F.zip_with("in_domain", F.lit(PRIOR_ROWS * total / total.sum()), lambda n, all_: (n + all_) / (F.col("domain_rows") + PRIOR_ROWS))
    prior = F.zip_with("shares", domain, lambda n, d: F.log((n + PRIOR_ROWS * d) / (F.col("rows") + PRIOR_ROWS)))
    return store.materialize(hosts.join(domains, "domain").select("_host", prior.alias("_prior")), "language-priors")


def add_evidence(logs: np.ndarray, named: int | None, right: float) -> None:
    """Add to a text's log-likelihoods that of a source's naming the language at place ``named``, if it names one."""
    if named is not None:
        n = len(logs)
        own, unknown = logs[named] + log(right), logs[-1] - log(max(n - 1, 1))
        logs += log((1 - right) / max(n - 2, 1))
        logs[named], logs[-1] = own, unknown


def identify(documents: DataFrame, model: Model, declared: str = "lang", address: str = "source") -> DataFrame:
    """Add ``language``, its ``probability``, and whether the text is ``recognised``.

    ``declared`` and ``address`` name the columns with the declared language and with the
    host or full address; null or unknown values there are no evidence.  Null and empty
    texts are ``und``.  Texts are scored twice, once for the hosts' priors, which costs
    less than keeping or moving them.
    """
    documents = documents.drop("language", "probability", "recognised")
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(address), F.lit("")), r"^(?:[a-zA-Z]+://)?([^/?#:]*)", 1))
    taken = {name.lower() for name in documents.columns}
    at, prior, said = (next(n for n in (name + "_" * i for i in count()) if n not in taken) for name in ("_host", "_prior", "_said"))
    documents = documents.withColumn(at, host).withColumn(said, _code(F.col(declared)))
    priors = host_priors(documents.select("text", F.col(at).alias("_host")), model)
    documents = documents.join(priors.toDF(at, prior), at, "left")
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def fused(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        languages, places = np.array(model.languages), {x: i for i, x in enumerate(model.languages[:-1])}
        for batch in batches:
            for part in flat.slices(batch, "text", flat.STEP_BYTES // 2):
                column = {name: part.column(i) for i, name in enumerate(part.schema.names)}
                logs = _likelihoods(column["text"], model) + column[prior].flatten().to_numpy().reshape(len(part), -1)
                for row, code, name in zip(logs, column[said].to_pylist(), column[at].to_pylist(), strict=True):
                    country = SUFFIX_LANGUAGE.get(name.rpartition(".")[2]) if "." in name else None
                    add_evidence(row, places.get(code), DECLARED_RIGHT)
                    add_evidence(row, places.get(country), SUFFIX_RIGHT)
                shares = _shares(logs)
                empty = np.array([not n for n in pc.binary_length(column["text"]).to_pylist()])
                best = np.where(empty, len(languages) - 1, shares.argmax(axis=1))
                sure = np.where(empty, 1.0, shares.max(axis=1))
                rest = part.drop_columns([at, prior, said])
                found = [pa.array(languages[best].tolist(), pa.string()), pa.array(sure), pa.array((languages[best] != UNKNOWN) & (sure >= LEAST_PROBABILITY))]
                yield pa.RecordBatch.from_arrays([*rest.columns, *found], [*rest.schema.names, "language", "probability", "recognised"])

    return documents.mapInArrow(fused, f"{own}, language string, probability double, recognised boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, its probability, and whether the document is kept for it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(documents.select("doc_id", "text", "lang", "source"), train(documents))
    return found.select("doc_id", "language", "probability", F.col("recognised").alias("kept"))
