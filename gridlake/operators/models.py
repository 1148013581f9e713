"""Temperature-demand models fitted per region by least squares.

All fits are built from sufficient statistics (sums of products) computed by one
grouped aggregation, so the data is never gathered into a task per region; the
small per-region systems are then solved with column expressions. Models that read the
region-days more than once store them first, so that the feeds are joined once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.numeric import exact, mean_double
from gridlake.operators.curate import clean_energy, clean_weather
from gridlake.operators.quality import implausible_demand, implausible_temperature
from gridlake.sources.staging import settle

BASE_TEMP_F = 65.0


def region_days(joined: DataFrame) -> DataFrame:
    """One row per region and date: mean temperature and mean demand of its joined rows."""
    return joined.groupBy("region_id", "date").agg(
        mean_double("temp_mean_f").alias("temp"),
        mean_double("avg_demand_mwh").alias("demand"))


def stored_region_days(joined: DataFrame) -> DataFrame:
    return settle(region_days(joined), "region-days")


def regional_temp_sensitivity(joined: DataFrame) -> DataFrame:
    """Per region: change of daily mean demand per 10 °F, intercept at 0 °F and r²."""
    rd = region_days(joined)
    agg = rd.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("demand", "temp").alias("slope"),
        F.regr_intercept("demand", "temp").alias("intercept"),
        F.var_pop("temp").alias("var_t"), F.var_pop("demand").alias("var_d"),
        F.covar_pop("demand", "temp").alias("cov"))
    usable = (F.col("days") >= 2) & (F.col("var_t") > 0)
    return agg.select(
        "region_id", "days",
        F.when(usable, F.col("slope") * 10).alias("slope_per_10f"),
        F.when(usable, F.col("intercept")).alias("intercept"),
        F.when(usable, F.try_divide(F.col("cov") * F.col("cov"), F.col("var_t") * F.col("var_d"))).alias("r2"))


def _sums(df: DataFrame, keys: list[str], x1: str, x2: str, y: str) -> DataFrame:
    """Sums needed for the normal equations of ``y ~ 1 + x1 + x2``."""
    c = F.col
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(c(x1)).alias("s1"), F.sum(c(x2)).alias("s2"), F.sum(c(y)).alias("sy"),
        F.sum(c(x1) * c(x1)).alias("s11"), F.sum(c(x2) * c(x2)).alias("s22"),
        F.sum(c(x1) * c(x2)).alias("s12"), F.sum(c(x1) * c(y)).alias("s1y"),
        F.sum(c(x2) * c(y)).alias("s2y"), F.sum(c(y) * c(y)).alias("syy"))


def _det3(a, b, c, d, e, f, g, h, i):
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _solve(df: DataFrame, rank_tol: float = 1e-9) -> DataFrame:
    """Solve the 3x3 normal equations by Cramer's rule; ``full_rank`` flags usable fits.

    A fit is rank-deficient when the determinant is negligible against the product of
    the diagonal, which is what an all-zero or collinear regressor gives.
    """
    c = F.col
    n, s1, s2, sy = c("n"), c("s1"), c("s2"), c("sy")
    s11, s22, s12, s1y, s2y = c("s11"), c("s22"), c("s12"), c("s1y"), c("s2y")
    det = _det3(n, s1, s2, s1, s11, s12, s2, s12, s22)
    det_a = _det3(sy, s1, s2, s1y, s11, s12, s2y, s12, s22)
    det_b = _det3(n, sy, s2, s1, s1y, s12, s2, s2y, s22)
    det_c = _det3(n, s1, sy, s1, s11, s1y, s2, s12, s2y)
    scale = n * s11 * s22
    full = (det.isNotNull()) & (scale > 0) & (F.abs(det) > F.lit(rank_tol) * scale)
    return (df.withColumn("full_rank", full)
            .withColumn("a", F.when(full, det_a / det))
            .withColumn("b", F.when(full, det_b / det))
            .withColumn("c", F.when(full, det_c / det)))


def demand_temperature_model(joined: DataFrame, base_f: float = BASE_TEMP_F) -> DataFrame:
    """Per region: demand ≈ base + heat × HDD + cool × CDD, with the fit's RMSE.

    The residuals are summed in a second pass over region-days joined to the fitted
    coefficients (a small table), which keeps the error exact rather than derived from
    differences of large sums.
    """
    return degree_day_fit(stored_region_days(joined), base_f)


def degree_day_fit(region_days: DataFrame, base_f: float = BASE_TEMP_F) -> DataFrame:
    """The fit of ``demand_temperature_model`` to stored region-days with ``temp`` and ``demand``."""
    rd = (region_days
          .withColumn("hdd", F.greatest(F.lit(0.0), F.lit(base_f) - F.col("temp")))
          .withColumn("cdd", F.greatest(F.lit(0.0), F.col("temp") - F.lit(base_f))))
    fit = _solve(_sums(rd, ["region_id"], "hdd", "cdd", "demand"))
    fit = fit.where(F.col("full_rank") & (F.col("n") >= 3)).select(
        "region_id", F.col("n").cast("long").alias("days"),
        F.col("a").alias("base"), F.col("b").alias("heat"), F.col("c").alias("cool"))
    resid = F.col("demand") - (F.col("base") + F.col("heat") * F.col("hdd")
                               + F.col("cool") * F.col("cdd"))
    sse = (rd.join(fit, "region_id", "inner").groupBy("region_id")
           .agg(F.sum(resid * resid).alias("sse")))
    return fit.join(sse, "region_id", "inner").select(
        "region_id", "days", "base", "heat", "cool",
        F.sqrt(F.col("sse") / F.col("days")).alias("rmse"))


def demand_gap_fill(raw_weather: DataFrame, raw_energy: DataFrame, city_regions: DataFrame,
                    start, end, base_f: float = BASE_TEMP_F) -> DataFrame:
    """Each region's demand for every day of ``[start, end]``: measured, else estimated from temperature.

    A region's temperature is the mean over the weather records of its mapped cities, so a day
    whose energy fetch failed still has one. Implausible values count as absent, in the means and in
    the fit. Days without a temperature, and regions without a usable fit, stay ``missing``.
    Weather is summed per city and day before the map copies it to the regions.
    """
    c = F.col
    city_days = (clean_weather(raw_weather).where(~implausible_temperature()).groupBy("city", "date")
                 .agg(F.sum(exact("temp_mean_f")).alias("total"), F.count("temp_mean_f").alias("n")))
    temps = (city_days.join(city_regions.select("city", "region_id"), "city").groupBy("region_id", "date")
             .agg((F.sum("total").cast("double") / F.sum("n")).alias("temp")))
    measured = (clean_energy(raw_energy).where(~implausible_demand()).groupBy("region_id", "date")
                .agg(mean_double("avg_demand_mwh").alias("demand")))
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    spine = raw_energy.select("region_id").distinct().withColumn("date", F.explode(days))
    rd = settle(spine.join(temps, ["region_id", "date"], "left").join(measured, ["region_id", "date"], "left"),
                "region-days")
    fit = degree_day_fit(rd.where("temp is not null and demand is not null"), base_f).drop("days")
    estimate = (c("base") + c("heat") * F.greatest(F.lit(0.0), F.lit(base_f) - c("temp"))
                + c("cool") * F.greatest(F.lit(0.0), c("temp") - F.lit(base_f)))
    source = F.when(c("demand").isNotNull(), "measured").when(estimate.isNotNull() & c("temp").isNotNull(), "estimated")
    return rd.join(fit, "region_id", "left").withColumn("source", F.coalesce(source, F.lit("missing"))).select(
        "region_id", "date", c("temp").alias("temp_f"),
        F.when(c("source") == "measured", c("demand")).when(c("source") == "estimated", estimate).alias("demand_mwh"),
        "source", F.when(c("source") == "estimated", c("rmse")).alias("error_mwh"))


def balance_point_temperature(joined: DataFrame, low_f: float = 40.0, high_f: float = 80.0,
                              step_f: float = 0.5, min_days: int = 4,
                              tie_tol: float = 1e-9) -> DataFrame:
    """Per region: the breakpoint temperature of the best two-sided linear fit.

    For every candidate t, demand ≈ a + b × max(0, t - temp) + c × max(0, temp - t).
    Each region-day is expanded once per candidate (a fixed, small factor) and one
    aggregation yields every candidate's normal equations. These give the error only up to the
    rounding of large sums, so the candidates near the best are measured again by their
    residuals. Fits whose error is then equal up to ``tie_tol`` count as ties and the lowest
    candidate wins.
    """
    steps = int(round((high_f - low_f) / step_f))
    rd = stored_region_days(joined)
    days = rd.groupBy("region_id").agg(F.count(F.lit(1)).alias("days"))
    cand = rd.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(steps)))) \
        .withColumn("t", F.lit(low_f) + F.col("k") * F.lit(step_f)) \
        .withColumn("below", F.greatest(F.lit(0.0), F.col("t") - F.col("temp"))) \
        .withColumn("above", F.greatest(F.lit(0.0), F.col("temp") - F.col("t")))
    fit = _solve(_sums(cand, ["region_id", "t"], "below", "above", "demand"))
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    sse = (F.col("syy") + a * a * F.col("n") + b * b * F.col("s11") + c * c * F.col("s22")
           - 2 * a * F.col("sy") - 2 * b * F.col("s1y") - 2 * c * F.col("s2y")
           + 2 * a * b * F.col("s1") + 2 * a * c * F.col("s2") + 2 * b * c * F.col("s12"))
    fit = fit.where(F.col("full_rank")).select(
        "region_id", "t", "a", "b", "c", "syy", F.greatest(F.lit(0.0), sse).alias("sse"))
    best = fit.groupBy("region_id").agg(F.min("sse").alias("best_sse"))
    close = fit.join(best, "region_id").where(F.col("sse") <= F.col("best_sse") + F.lit(1e-8) * F.col("syy"))
    residual = F.col("demand") - (F.col("a") + F.col("b") * F.greatest(F.lit(0.0), F.col("t") - F.col("temp"))
                                  + F.col("c") * F.greatest(F.lit(0.0), F.col("temp") - F.col("t")))
    measured = rd.join(close, "region_id").groupBy("region_id", "t", "a", "b", "c", "syy") \
        .agg(F.sum(residual * residual).alias("sse"))
    best = measured.groupBy("region_id").agg(F.min("sse").alias("best_sse"))
    near = measured.join(best, "region_id").where(
        F.col("sse") <= F.col("best_sse") * (1 + tie_tol) + F.lit(1e-15) * F.col("syy"))
    chosen = near.groupBy("region_id").agg(
        F.min_by(F.struct("t", "a", "b", "c", "sse"), F.col("t")).alias("m"))
    return (chosen.join(days, "region_id").where(F.col("days") >= min_days)
            .select("region_id", F.col("m.t").alias("balance_f"), F.col("m.a").alias("a"),
                    F.col("m.b").alias("b"), F.col("m.c").alias("c"), F.col("m.sse").alias("sse")))


def demand_forecast_backtest(joined: DataFrame, cutoff=None, base_f: float = BASE_TEMP_F) -> DataFrame:
    """Held-out accuracy of the degree-day model per region.

    The model is fitted on region-days before ``cutoff`` and scored on the region-days
    from ``cutoff`` (by default, after 80 % of the span) on: mean absolute error, mean absolute percentage error (over days
    with non-zero demand) and the bias (mean of prediction minus actual). Regions whose
    training fit is rank-deficient, or that have no held-out day, give no row.
    """
    rd = (stored_region_days(joined)
          .withColumn("hdd", F.greatest(F.lit(0.0), F.lit(base_f) - F.col("temp")))
          .withColumn("cdd", F.greatest(F.lit(0.0), F.col("temp") - F.lit(base_f))))
    if cutoff is None:
        first, last = rd.agg(F.min("date"), F.max("date")).first()
        cutoff = first + dt.timedelta(days=int((last - first).days * 0.8)) if first else dt.date(1, 1, 1)
    before = F.col("date") < F.lit(cutoff).cast("date")
    fit = _solve(_sums(rd.where(before), ["region_id"], "hdd", "cdd", "demand"))
    fit = fit.where(F.col("full_rank") & (F.col("n") >= 3)).select(
        "region_id", F.col("n").cast("long").alias("train_days"),
        F.col("a").alias("base"), F.col("b").alias("heat"), F.col("c").alias("cool"))
    test = rd.where(~before).join(fit, "region_id", "inner")
    pred = F.col("base") + F.col("heat") * F.col("hdd") + F.col("cool") * F.col("cdd")
    err = pred - F.col("demand")
    return test.groupBy("region_id", "train_days").agg(
        F.count(F.lit(1)).alias("test_days"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(F.col("demand") != 0, F.abs(err) / F.abs(F.col("demand")))).alias("mape"),
        F.avg(err).alias("bias"))


def weather_adjusted_trend(joined: DataFrame, base_f: float = BASE_TEMP_F) -> DataFrame:
    """Per region and year: the degree-day fit, and the demand it gives under the region's normal weather.

    Normal weather is the region's mean heating and cooling degree days over all years. The fits
    use variances and covariances, which stay accurate where sums of squares would cancel. Years
    with fewer than three region-days, or whose days do not determine the fit, give no row.
    """
    c = F.col
    rd = (stored_region_days(joined)
          .withColumn("hdd", F.greatest(F.lit(0.0), F.lit(base_f) - c("temp")))
          .withColumn("cdd", F.greatest(F.lit(0.0), c("temp") - F.lit(base_f))))
    normal = rd.groupBy("region_id").agg(F.avg("hdd").alias("normal_hdd"), F.avg("cdd").alias("normal_cdd"))
    stats = rd.where("date is not null").groupBy("region_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("hdd").alias("h"), F.avg("cdd").alias("k"), F.avg("demand").alias("actual_mwh"),
        F.var_pop("hdd").alias("hh"), F.var_pop("cdd").alias("kk"), F.covar_pop("hdd", "cdd").alias("hk"),
        F.covar_pop("hdd", "demand").alias("hd"), F.covar_pop("cdd", "demand").alias("kd"))
    det = c("hh") * c("kk") - c("hk") * c("hk")
    fit = stats.where((c("days") >= 3) & (det > 1e-12 * c("hh") * c("kk"))) \
        .withColumn("heat", (c("hd") * c("kk") - c("kd") * c("hk")) / det) \
        .withColumn("cool", (c("kd") * c("hh") - c("hd") * c("hk")) / det)
    adjusted = c("actual_mwh") + c("heat") * (c("normal_hdd") - c("h")) + c("cool") * (c("normal_cdd") - c("k"))
    fit = fit.join(normal, "region_id").withColumn("adjusted_mwh", adjusted)
    # One row per year: the window over a region is as long as its history has years.
    before = F.lag(F.struct("year", "adjusted_mwh")).over(Window.partitionBy("region_id").orderBy("year"))
    previous = F.when(before["year"] == c("year") - 1, before["adjusted_mwh"])
    return fit.withColumn("previous", previous).select(
        "region_id", "year", "days", "heat", "cool", "actual_mwh", "adjusted_mwh",
        (100 * (F.try_divide("adjusted_mwh", "previous") - 1)).alias("change_pct"))
