"""Market pricing: validate quoted outcome probabilities and turn them into odds.

A market is a set of rows (market_id, outcome, prob). Market-level sums come
from a ``groupBy(market_id)`` joined back to the rows, never from a window, so
a market with a huge number of outcomes is combined map-side.

The odds-ratio, power and Shin methods need the root of a market-level
equation. A market's probabilities are gathered into one array and the root is
bisected with ``aggregate``, the same way for every market size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.functions.columns import safe_ratio
from downfield.functions.odds import american_from_decimal, american_from_probability, closest_fraction

DEFAULT_MARGIN = 0.05

# Search brackets of the market parameter per method, and the parameter when the margin is 0.
SOLVER_BRACKETS = {
    "odds_ratio": (0.05, 5.0, 1.0),
    "power": (0.0001, 1.1, 1.0),
    "shin": (0.0, 0.4, 0.0),
}
BISECTION_STEPS = 60


def dedupe(markets: DataFrame) -> DataFrame:
    """Rows equal in (market_id, outcome) are copies: keep one of each."""
    return markets.dropDuplicates(["market_id", "outcome"])


def _bad_prob(p: Column) -> Column:
    return p.isNull() | (p <= 0) | (p >= 1)


def with_market_stats(rows: DataFrame) -> DataFrame:
    """Adds n_outcomes, raw_sum (of non-null prob) and any_bad per market."""
    stats = rows.groupBy("market_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_outcomes"),
        F.sum("prob").alias("raw_sum"),
        F.max(_bad_prob(F.col("prob")).cast("int")).alias("_bad"))
    return rows.join(stats, "market_id")


def normalize(markets: DataFrame, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Status per market and probabilities divided by their sum for valid markets.

    status: 'single_outcome' (n < 2), 'bad_prob' (a NULL or a prob outside
    (0, 1)), 'low_sum' (raw sum below 1 - margin), else 'ok'.
    """
    if margin < 0:
        raise ValueError("margin must be >= 0")
    rows = with_market_stats(dedupe(markets).select("market_id", "outcome", "prob"))
    status = (F.when(F.col("n_outcomes") < 2, F.lit("single_outcome"))
              .when(F.col("_bad") == 1, F.lit("bad_prob"))
              .when(F.col("raw_sum") < 1 - margin, F.lit("low_sum"))
              .otherwise(F.lit("ok")))
    return rows.select(
        "market_id", "outcome", "prob", "n_outcomes", "raw_sum",
        F.when(status == "ok", F.col("prob") / F.col("raw_sum")).alias("prob_norm"),
        status.alias("status"))


def priceable(markets: DataFrame, margin: float = DEFAULT_MARGIN, normalized: bool = True) -> DataFrame:
    """Rows with n (outcomes), p (the prob, normalised unless told otherwise) and status 'ok' or 'invalid'."""
    norm = normalize(markets, margin)
    ok = F.col("status") == "ok"
    return norm.select("market_id", "outcome", "prob", F.col("n_outcomes").alias("n"),
                       F.when(ok, F.col("prob_norm" if normalized else "prob")).alias("p"),
                       F.when(ok, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"))


def _check_args(margin: float, gross_margin: float) -> None:
    if margin < 0:
        raise ValueError("margin must be >= 0")
    if not 0 <= gross_margin < 1:
        raise ValueError("gross_margin must be in [0, 1)")


CLOSED_FORMS = ("basic", "wpo", "additive", "balanced_book")


def _closed_form(method: str, margin: float, gross_margin: float) -> tuple[Column, Column | None]:
    """Odds of a priceable row, and the method's parameter if it reports one."""
    p, n, m = F.col("p"), F.col("n").cast("double"), F.lit(float(margin))
    ok = F.col("status") == "ok"
    param = None
    if method == "basic":
        odds = F.lit(1.0) / (p * (F.lit(1.0) + m))
    elif method == "wpo":
        s = m / (n * p)
        odds, param = (F.lit(1.0) / p) / (F.lit(1.0) + s), F.when(ok, s).alias("specific_margin")
    elif method == "additive":
        odds = F.lit(1.0) / (p + m / n)
    elif method == "balanced_book":
        z = safe_ratio(F.lit(1.0 - gross_margin) * (F.lit(1.0) + m) - F.lit(1.0), n - F.lit(1.0))
        odds = ((n - F.lit(1.0)) * z + F.lit(1.0)) / ((F.lit(1.0) + m) * (p * (F.lit(1.0) - z) + z))
        param = F.when(ok, z).alias("z")
    else:
        raise ValueError(f"unknown closed-form method {method!r}")
    return F.when(ok, odds), param


def price_closed_form(markets: DataFrame, method: str, margin: float = DEFAULT_MARGIN,
                      gross_margin: float = 0.0) -> DataFrame:
    """Methods with a closed form: basic, wpo, additive, balanced_book."""
    _check_args(margin, gross_margin)
    odds, param = _closed_form(method, margin, gross_margin)
    return priceable(markets, margin).select("market_id", "outcome", "prob", odds.alias("odds"), "status",
                                             *([] if param is None else [param]))


def _term(method: str, p: Column, theta: Column) -> Column:
    """Per-outcome summand of the market equation for parameter ``theta``."""
    if method == "odds_ratio":
        return theta * p / (F.lit(1.0) - p + theta * p)
    if method == "power":
        return F.pow(p, theta)
    if method == "shin":
        return F.sqrt(theta * p + (F.lit(1.0) - theta) * p * p)
    raise ValueError(method)


def _excess(method: str, total: Column, margin: float, gross_margin: float) -> Column:
    """Market equation residual: implied total minus (1 + margin)."""
    if method == "shin":
        implied = total * total / F.lit(1.0 - gross_margin)
    else:
        implied = total
    return implied - F.lit(1.0 + margin)


def _implied(method: str, p: Column, theta: Column, total: Column, gross_margin: float) -> Column:
    """Implied probability of one outcome given the solved parameter."""
    if method == "shin":
        y = _term("shin", p, theta)
        return y * total / F.lit(1.0 - gross_margin)
    return _term(method, p, theta)


def _bisect_array(method: str, probs: Column, lo: float, hi: float, margin: float,
                  gross_margin: float) -> Column:
    """Root of the market residual over [lo, hi] by bisection on an array of probs; NULL if none."""
    def residual(theta: Column) -> Column:
        total = F.aggregate(probs, F.lit(0.0), lambda acc, p: acc + _term(method, p, theta))
        return _excess(method, total, margin, gross_margin)

    r_lo, r_hi = residual(F.lit(lo)), residual(F.lit(hi))
    init = F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.signum(r_lo).alias("s"))

    def step(state, _i):
        mid = (state["lo"] + state["hi"]) / 2
        same = F.signum(residual(mid)) * state["s"] > 0
        return F.struct(F.when(same, mid).otherwise(state["lo"]).alias("lo"),
                        F.when(same, state["hi"]).otherwise(mid).alias("hi"), state["s"].alias("s"))

    root = F.aggregate(F.sequence(F.lit(1), F.lit(BISECTION_STEPS)), init, step,
                       lambda s: (s["lo"] + s["hi"]) / 2)
    return F.when(r_lo * r_hi <= 0, root)


def _solved_params(rows: DataFrame, method: str, probs: Column, margin: float, gross_margin: float) -> DataFrame:
    """Adds the market's parameter ``<method>_theta`` and, for Shin, the total its prices need."""
    lo, hi, at_zero = SOLVER_BRACKETS[method]
    theta = F.lit(float(at_zero)) if margin == 0 else _bisect_array(method, probs, lo, hi, margin, gross_margin)
    rows = rows.withColumn(f"{method}_theta", theta)
    total = (F.aggregate(probs, F.lit(0.0), lambda acc, q: acc + _term("shin", q, F.col("shin_theta")))
             if method == "shin" else F.lit(None).cast("double"))
    return rows.withColumn(f"{method}_total", total)


def _with_solved(rows: DataFrame, methods: list[str], margin: float, gross_margin: float) -> DataFrame:
    """Priceable rows with the parameters of their market for each method.

    A market's probabilities are solved as one array, whatever their number: 8 bytes for
    each of the teams that can win it.
    """
    params = (rows.filter(F.col("status") == "ok").groupBy("market_id").agg(F.sort_array(F.collect_list("p")).alias("_probs")))
    for method in methods:
        params = _solved_params(params, method, F.col("_probs"), margin, gross_margin)
    return rows.join(params.drop("_probs"), "market_id", "left")


def _solved_odds(method: str, gross_margin: float) -> Column:
    q = _implied(method, F.col("p"), F.col(f"{method}_theta"), F.col(f"{method}_total"), gross_margin)
    return F.when((F.col("status") == "ok") & F.col(f"{method}_theta").isNotNull(), F.lit(1.0) / q)


def price_solved(markets: DataFrame, method: str, margin: float = DEFAULT_MARGIN, gross_margin: float = 0.0) -> DataFrame:
    """Odds-ratio, power or Shin pricing: solve each market's parameter, then price rows.

    Output: market_id, outcome, odds, status ('ok', 'no_root', 'invalid') and
    the parameter (c, k or z). With margin 0 the parameter is fixed (1, 1, 0).
    """
    _check_args(margin, gross_margin)
    priced = _with_solved(priceable(markets, margin), [method], margin, gross_margin)
    theta = F.col(f"{method}_theta")
    status = (F.when(F.col("status") != "ok", F.lit("invalid"))
              .when(theta.isNull(), F.lit("no_root")).otherwise(F.lit("ok")))
    param_name = {"odds_ratio": "c", "power": "k", "shin": "z"}[method]
    return priced.select("market_id", "outcome", "prob", _solved_odds(method, gross_margin).alias("odds"),
                         status.alias("status"), F.when(F.col("status") == "ok", theta).alias(param_name))


def price_all_methods(markets: DataFrame, margin: float = DEFAULT_MARGIN, gross_margin: float = 0.0,
                      normalized: bool = True) -> DataFrame:
    """Odds of every market by all seven margin methods side by side.

    ``normalized=False`` prices the probabilities as quoted instead of dividing them by
    their sum. A method whose equation has no root leaves its odds NULL for that market.
    """
    _check_args(margin, gross_margin)
    priced = _with_solved(priceable(markets, margin, normalized), list(SOLVER_BRACKETS), margin, gross_margin)
    odds = [_closed_form(m, margin, gross_margin)[0].alias(m) for m in CLOSED_FORMS]
    return priced.select("market_id", "outcome", *odds, *[_solved_odds(m, gross_margin).alias(m) for m in SOLVER_BRACKETS], "status")


def naive_prices(markets: DataFrame) -> DataFrame:
    """Raw-probability prices: decimal (2 places), American and fractional."""
    rows = dedupe(markets).select("market_id", "outcome", "prob")
    p = F.col("prob")
    valid = p.isNotNull() & (p > 0) & (p < 1)
    vp = F.when(valid, p)
    return rows.select(
        "market_id", "outcome",
        F.bround(F.lit(1.0) / vp, 2).alias("decimal_odds"),
        american_from_probability(vp).alias("american"),
        closest_fraction(F.lit(1.0) / vp - F.lit(1.0)).alias("fractional"))


def quote_board(priced: DataFrame) -> DataFrame:
    """Board of priced rows (with their raw ``prob``): decimal, American, fractional odds."""
    d = F.col("odds")
    return priced.select(
        "market_id", "outcome", d.alias("decimal"), american_from_decimal(d).alias("american"),
        closest_fraction(d - F.lit(1.0)).alias("fractional"), "prob")
