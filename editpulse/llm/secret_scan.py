"""Secrets in texts: known formats, and strings that look random to character Markov models.

Two models hold how often each character follows another, one in random
strings and one in ordinary identifiers.  Their log-likelihood ratio, summed over
a string, tells which kind it belongs to.  Both are trained from a small table of
labelled strings, never from the texts to be scanned: secrets among those would
teach the models that their own characters are ordinary.
"""

from __future__ import annotations

import math
from base64 import b32encode, b64encode, urlsafe_b64encode
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.text import let
from editpulse.sources.tables import read_table

# Kind, pattern, group that must be long enough, and how long.
FORMATS = [
    ("assign", "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),  # shorter runs fail anyway
]
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Log-likelihood ratio over which a string counts as random.
RANDOM_RATIO = 12.0
# Random strings may hold any pair of characters, so their model starts from this many evenly spread ones.
EVEN_PAIRS = 1000.0

# Words of ordinary identifiers; the default labelled strings are built from them.
WORDS = """
    access account action active address after amount answer archive array author available background balance because before between
    block branch browser buffer build button cache calendar category change channel character check child choose class client close
    collection column command comment common company complete config connection content context control copy country create current
    customer database default delete description design device directory display document domain double download driver dynamic
    east edit element email empty enable engine equal error event example exchange execute export extension factory failure feature
    field figure file filter find first folder format forward function general generate global graph group handler header height
    history holder image import index information initial input insert instance interface internal invalid issue item job journal
    keyboard knowledge label language last layer layout length level library limit link list listener local location login lookup
    machine manager market matrix maximum member memory message method minimum model module monitor month name native network next
    normal notification number object office offset only open operation option order output owner package page parameter parent
    path pattern payment people picture player point policy position previous price primary private process product profile project
    property protocol provider public python quality query question queue quick range reader record reference region register release
    remove report request required reset resource response result return review right rule sample schedule school science screen
    search second section select sequence server service session setting shared short signal simple size socket software source
    special standard start state static status storage string student style subject success summary support switch symbol system
    table target task template test text theme thread time title tools total trade transaction transfer tree type unit university
    update upload user utility validation value variable vector version video view visible volume warning watch water weather website
    week weight widget width window without word work world wrapper write xml year young zero zone
    abschnitt anwendung arbeit aufgabe ausgabe beschreibung bezeichnung datenschutz einstellung entwicklung ergebnis flughafen
    freundschaft geschwindigkeit gesellschaft gesundheit haushalt jahrhundert kraftfahrzeug krankenhaus landwirtschaft nachricht
    rechtschreibung schifffahrt sicherheit verantwortlich verpflichtung versicherung verwaltung wahrscheinlich wirtschaft
    wissenschaft zeitschrift zusammenarbeit zwischen
    aujourd beaucoup changement chercheur environnement fonctionnement gouvernement heureusement jeunesse lequel lieux maintenant
    nouvelle ouvrage peinture quelque travail utilisateur voyageur
    actualmente archivo ayuntamiento biblioteca ciudadanos conocimiento desarrollo espacio funcionamiento hijos jugadores lenguaje
    naturaleza querido respuesta seguridad trabajador universidad
""".split()

# Matches whose places are worked out together.
RUN = 256
SPANS = "array<struct<start:int,end:int,value:string>>"


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches: start and end in characters, and the text of ``group``."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(part["found"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], span)).alias("spans"))

    none = F.array().cast(SPANS)
    place = lambda at, parts: F.aggregate(parts, F.struct(at.alias("at"), none.alias("spans")), add)

    def add_run(state: Column, run: Column) -> Column:
        placed = lambda found: F.struct(found["at"].alias("at"), F.concat(state["runs"], F.array(found["spans"])).alias("runs"))
        return let(place(state["at"], run), placed)

    # Appending copies a list, so matches are placed in runs: time then grows with a text, not with its square.
    runs = lambda parts: F.transform(F.sequence(F.lit(0), F.size(parts) - 1, F.lit(RUN)), lambda first: F.slice(parts, first + 1, F.lit(RUN)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("runs"))
    spans = F.aggregate(let(parts, runs), start, add_run, lambda state: F.flatten(state["runs"]))
    return F.when(text.rlike(pattern), spans).otherwise(none)


def known_formats(text: Column) -> Column:
    """Matches of ``FORMATS``: start, place of the kind, kind, end and value."""
    kinds = []
    for order, (kind, pattern, group, least) in enumerate(FORMATS):
        long_enough = F.filter(find_all(text, pattern, group), lambda s: F.length(s["value"]) >= least)
        kinds.append(F.transform(long_enough, lambda s: F.struct(s["start"], F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"], s["value"])))
    return F.concat(*kinds)


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``_known`` and, apart from them, ``_candidates``: long strings that might be random."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("_known", known_formats(text)).withColumn("_strings", find_all(text, CANDIDATE))
    apart = F.filter("_strings", lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    found = F.struct(F.col("_known"), apart.alias("_candidates"))
    # A generator's output is computed once, whatever reads it.
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("_known", "_strings")], F.inline(F.array(found)))


def pair_codes(value: Column) -> Column:
    """A number for each pair of neighbouring characters; characters outside ``ALPHABET`` count as one."""
    codes = F.transform(F.split(value, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))
    size = len(ALPHABET) + 1
    return let(codes, lambda codes: F.transform(F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))), lambda code, i: F.get(codes, i) * size + code))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, from ``samples(value, random)``.

    Counts cover all samples; at most one row for each pair and label reaches the driver.
    """
    pairs = samples.where("random IS NOT NULL").select("random", F.explode(pair_codes(F.coalesce("value", F.lit("")))).alias("pair"))
    size = len(ALPHABET) + 1
    counts = {True: [0.0] * size**2, False: [0.0] * size**2}
    for random, pair, n in pairs.groupBy("random", "pair").count().collect():
        counts[random][pair] = float(n)

    def shares(table: list[float], even: float) -> list[float]:
        rows = [table[i : i + size] for i in range(0, size**2, size)]
        return [math.log((n + even / size) / (sum(row) + even)) for row in rows for n in row]

    return [a - b for a, b in zip(shares(counts[True], EVEN_PAIRS), shares(counts[False], 1.0))]


def ratio(value: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a string: over zero if random strings explain it better."""
    return F.aggregate(pair_codes(value), F.lit(0.0), lambda total, pair: total + F.get(F.lit(model), pair))


def scan(docs: DataFrame, model: list[float]) -> DataFrame:
    """Add ``_secrets`` to ``docs``: each secret's start, kind, end and text, in order.

    Known formats are ``assign``, ``access`` and ``hex``; ``random`` are other
    strings that ``model`` finds random.  Null and empty texts have none, and
    each row is scanned on its own, with all its columns kept.
    """
    return _judge(with_candidates(docs), model)


def _judge(found: DataFrame, model: list[float]) -> DataFrame:
    random = F.filter("_candidates", lambda s: ratio(s["value"], model) > RANDOM_RATIO)
    added = F.transform(random, lambda s: F.struct(s["start"], F.lit(len(FORMATS)).alias("order"), F.lit("random").alias("kind"), s["end"], s["value"]))
    return found.withColumn("_secrets", F.array_sort(F.concat("_known", added))).drop("_known", "_candidates")


def default_samples(spark: SparkSession) -> DataFrame:
    """Labelled strings: ordinary names, paths, dates, numbers and rules, and digests in the usual encodings."""
    ordinary = [c * 60 for c in ALPHABET] + ["+" + line * (i % 9 + 2) + "+" + line * (i % 7 + 2) + "+" for line in "-=" for i in range(60)]
    ordinary += [ALPHABET[:26], ALPHABET[26:52], ALPHABET[52:62]] + [str(7**i) for i in range(20, 120)]
    for i, first in enumerate(WORDS):
        second, third = WORDS[(7 * i + 3) % len(WORDS)], WORDS[(11 * i + 5) % len(WORDS)]
        words, titles = [first, second, third], [first.title(), second.title(), third.title()]
        ordinary += [*(mark.join(words) for mark in ("", "_", "-", "/")), "_".join(words).upper(), "-".join(words).upper(), "".join(titles), "".join([first, *titles[1:]])]
        day = f"{1990 + i % 40}-{i % 12 + 1:02}-{i % 28 + 1:02}"
        ordinary += [f"/{titles[0]}_{second}/{day.replace('-', '/')}/{third}-{i}", f"{first}={37 * i}", f"{first}={second}", f"{first}{i % 10}_{second}-{i % 100}", f"{day}T{i % 24:02}-{i % 60:02}_{7919 * i}"]
    digests = [sha256(str(i).encode()).digest() for i in range(200)]
    random = [text for d in digests for text in (d.hex(), d.hex().upper(), *(encode(d).decode().rstrip("=") for encode in (b64encode, urlsafe_b64encode, b32encode)))]
    rows = [(value, False) for value in ordinary] + [(value, True) for value in random]
    return spark.createDataFrame(rows, "value string, random boolean").coalesce(1)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan(docs, train(default_samples(spark)))
    known = F.filter("_secrets", lambda s: s["order"] < len(FORMATS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind, *_ in FORMATS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("_secrets")).alias("spans"))
