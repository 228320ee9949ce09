"""How often to read each document so that a corpus meets target weights per domain.

Domains are soft: a classifier, fitted on a labelled table, gives each document a probability for each domain. Rates
then come from a least-squares fit by projected gradient steps: each one moves all rates against the gradient and lifts
those that fall too low. A step is one number per domain, and a document's rate follows from its probabilities and the
steps so far, so no rates are stored; a pass over the documents only sums tokens per domain and per pair of domains.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint_root


def word_features(text: Column) -> Column:
    """Every word in lower case, and its last two characters: topics show in words, languages in endings too."""
    words = F.split(F.lower(F.trim(text)), r"\s+")
    return F.concat(words, F.transform(words, lambda w: F.concat(F.lit("-"), F.right(w, F.lit(2)))))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, fit_rows: int = 20_000) -> tuple[DataFrame, list[str]]:
    """Adds n_tokens (words) and `posteriors`, one probability per domain, to `docs` (text and other columns).

    `labelled` (text, domain) holds examples; about `fit_rows` of them, chosen by a hash of the text, fit the model.
    With one domain its probability is 1; without examples there are no domains.
    """
    known = labelled.filter("domain is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("domain").cast("string").alias("domain"))
    share = min(1.0, fit_rows / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 53)) < int(share * (1 << 53)))
    known = known.select("domain", word_features(F.col("text")).alias("words")).checkpoint()
    domains = sorted(r[0] for r in known.select("domain").distinct().collect())
    text = F.coalesce("text", F.lit(""))
    n_tokens = F.when(F.trim(text) == "", 0).otherwise(F.size(F.split(F.trim(text), r"\s+"))).cast("long")
    if len(domains) < 2:
        return docs.withColumns({"n_tokens": n_tokens, "posteriors": F.array(*[F.lit(1.0) for _ in domains]).cast("array<double>")}), domains
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 14),
        Normalizer(inputCol="counts", outputCol="features"),
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(maxIter=25, regParam=1e-4, family="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(known)
    # The documents' own columns stay in one, so that none can clash with the model's.
    scored = docs.select(F.struct(*docs.columns).alias("document"), n_tokens.alias("n_tokens"), word_features(text).alias("words"))
    for stage in (model.stages[0], model.stages[1], model.stages[3]):
        scored = stage.transform(scored)
    own = [F.col("document")[c].alias(c) for c in docs.columns if c not in ("n_tokens", "posteriors")]
    return scored.select(*own, "n_tokens", vector_to_array("probability").alias("posteriors")), domains


def document_rate(rows: DataFrame, weights: list[float], least_rate: float = 0.0, passes: int = 60, tolerance: float = 1e-4) -> Column:
    """How often to read each document, as an expression over `posteriors`, fitted to rows with n_tokens and posteriors.

    The expected tokens per domain then stand to each other as `weights`. The total is the smallest for which no domain
    as a whole is thinned out. Rates start at 1 and don't fall below `least_rate`; if that keeps the weights out of
    reach, the squared deviations are as small as they can be. Steps end when the deviations, or what a step still
    moves (the projected gradient), are under `tolerance` of the total. Domains without tokens can't be raised.
    """
    domains = range(len(weights))
    pairs = [(j, k) for j in domains for k in domains if j <= k]
    wanted = np.array(weights, float) / (sum(weights) or 1.0)
    least, p = F.lit(float(least_rate)), F.col("posteriors")

    def rate(steps: list[np.ndarray]) -> Column:
        # As the steps are data, every pass runs the same code.
        start = F.lit(max(1.0, float(least_rate)))
        if not steps:
            return start
        dot = lambda step: F.aggregate(F.zip_with("posteriors", step, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        return F.aggregate(F.lit([[float(x) for x in step] for step in steps]), start, lambda r, step: F.greatest(least, r - dot(step)))

    def measured(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, float]:
        """Tokens per domain, tokens of documents above the least rate per pair of domains, and tokens moved by the last step."""
        at = rows.select("n_tokens", "posteriors", rate(steps).alias("r"), rate(steps[:-1]).alias("before"))
        free = F.when(F.col("r") > least, F.col("n_tokens")).otherwise(0)
        sums = [F.sum(F.col("n_tokens") * F.abs(F.col("r") - F.col("before")))]
        sums += [F.sum(F.col("n_tokens") * p[k] * F.col("r")) for k in domains] + [F.sum(free * p[j] * p[k]) for j, k in pairs]
        moved, *others = (float(x or 0) for x in at.agg(*sums).first())
        curve = np.zeros((len(weights), len(weights)))
        for (j, k), x in zip(pairs, others[len(weights) :], strict=True):
            curve[j, k] = curve[k, j] = x
        return np.array(others[: len(weights)]), curve, moved

    if not weights:
        return rate([])
    own = np.array([float(x or 0) for x in rows.agg(*(F.sum(F.col("n_tokens") * p[k]) for k in domains)).first()])
    total = max((o / w for o, w in zip(own, wanted, strict=True) if w > 0), default=0.0)
    goal = np.where(own > 0, wanted * total, 0.0)
    ridge = np.diag(np.where(own > 0, 1e-8 * own, 1.0))
    steps: list[np.ndarray] = []
    sums, curve, _ = measured(steps)
    # With this metric a full gradient step never overshoots, whichever rates are held.
    metric = np.linalg.inv(np.array(rows.agg(*(F.sum(F.col("n_tokens") * p[j] * p[k]) for j in domains for k in domains)).first(), dtype=float).reshape(curve.shape) + ridge) if total else ridge
    for _ in range(passes):
        off = sums - goal
        if np.abs(off).max() <= tolerance * total:
            break
        # First as if the held rates stayed held, which ends in few steps; if that doesn't help, the plain step.
        for step in (np.linalg.solve(curve + ridge, off), metric @ off):
            new, new_curve, moved = measured([*steps, step])
            if (new - goal) @ metric @ (new - goal) < (1 - 1e-3) * (off @ metric @ off):
                break
        steps, sums, curve = [*steps, step], new, new_curve
        if moved <= tolerance * total:
            break
    return rate(steps)


def mixed_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least_rate: float = 0.0, fit_rows: int = 20_000, with_text: bool = True) -> DataFrame:
    """`docs` with n_tokens, posteriors (by domain), rate and copies; existing columns of these names are replaced.

    `targets` gives each domain's weight; where the labelled table doesn't know a domain the others share its weight, a
    domain without a target gets weight 0. Without labelled rows there are no domains, and every rate is 1. `copies` rounds the rate up or down at random, but the same way each time, so
    that the copies of many documents add up to their rates. Null and empty texts have no tokens and take the rate of
    their posteriors. Repeated rows are rated each on their own; an empty table stays empty. `with_text` says whether
    the result has the text; it then classifies the documents again instead of storing them in between.
    """
    checkpoint_root(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("n_tokens", "posteriors", "rate", "copies", "chance")]
    scored, domains = domain_posteriors(docs.select(kept), labelled, fit_rows)
    scored = scored.withColumn("chance", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30))
    if with_text:
        fitted = scored.select("n_tokens", "posteriors").checkpoint()
    else:
        scored = fitted = scored.drop("text").checkpoint()
    rated = scored.withColumn("rate", document_rate(fitted, [targets.get(d, 0.0) for d in domains], least_rate))
    return rated.withColumns(
        {"copies": F.floor(F.col("rate") + F.col("chance")).cast("int"), "posteriors": F.map_from_arrays(F.array(*map(F.lit, domains)).cast("array<string>"), "posteriors")}
    ).drop("chance")
