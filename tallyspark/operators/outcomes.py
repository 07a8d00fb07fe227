"""Deciding an outcome for each pending return task.

The first matching rule wins:

1. platform not supported (blank included)      -> 'Platform not supported'
2. the sheet's session for the platform failed  -> 'Login failed'
3. earlier status contains 'cancelled'          -> 'Already Cancelled & Refunded' (success)
4. earlier status contains 'not yet delivered'  -> 'Not yet delivered'
5. earlier status contains 'support'            -> 'Support Needed'
6-10. the task's captured attempt decides (``classify_attempts``).

A task that needs an attempt but has none, or has two different captures,
gets no outcome and stays pending. Every rule is a column expression over one
task row joined to its attempt, so one task never affects another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tallyspark.functions import extract
from tallyspark.functions.text import platform_key, strip_ws
from tallyspark.operators.tasks import SUPPORTED_PLATFORMS
from tallyspark.schemas import OUTCOME_COLUMNS, TASK_KEY

ATTEMPT_COLUMNS = ["source_file", "row_number", "captured_at", "order_page_text",
                   "return_offered", "confirmation_text", "error"]
_ATTEMPT_FIELDS = [c for c in ATTEMPT_COLUMNS if c not in TASK_KEY]

NO_RETURN_BUTTON = ("No return button found. May be out of return window or requires "
                    "manual support.")
UNVERIFIED = "Return flow completed but could not verify success."


def _outcome(success, return_id, status, refund, log) -> Column:
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)
    return F.struct(lit(success).cast("boolean").alias("success"),
                    lit(return_id).cast("string").alias("return_id"),
                    lit(status).cast("string").alias("return_status"),
                    lit(refund).cast("decimal(18,2)").alias("refund_amount"),
                    lit(log).cast("string").alias("log_message"))


def _prior() -> Column:
    return F.lower(F.coalesce(F.col("return_status"), F.lit("")))


def _trimmed_platform() -> Column:
    return strip_ws(F.coalesce(F.col("platform"), F.lit("")))


def triage_outcome(prior: Column) -> Column:
    """Rules 3 to 5 as the triage label, 'attempt' when none applies."""
    return (F.when(prior.contains("cancelled"), F.lit("Already Cancelled & Refunded"))
            .when(prior.contains("not yet delivered"), F.lit("Not yet delivered"))
            .when(prior.contains("support"), F.lit("Support Needed"))
            .otherwise(F.lit("attempt")))


def triage_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.select(*TASK_KEY, triage_outcome(_prior()).alias("outcome"))


def failed_sessions(failures: DataFrame) -> DataFrame:
    """Distinct (sheet, compared platform) pairs whose login failed."""
    return failures.select("source_file", platform_key(F.col("platform")).alias("_fail_key")) \
        .distinct()


def with_session_flag(tasks: DataFrame, failures: DataFrame) -> DataFrame:
    fails = failed_sessions(failures).withColumn("_login_failed", F.lit(True))
    keyed = tasks.withColumn("_fail_key", platform_key(F.col("platform")))
    return (keyed.join(fails, ["source_file", "_fail_key"], "left")
            .withColumn("_login_failed", F.coalesce(F.col("_login_failed"), F.lit(False)))
            .drop("_fail_key"))


def flag_login_failures(tasks: DataFrame, failures: DataFrame,
                        supported=SUPPORTED_PLATFORMS) -> DataFrame:
    supported_tasks = tasks.filter(platform_key(F.col("platform")).isin(list(supported)))
    flagged = with_session_flag(supported_tasks, failures).filter(F.col("_login_failed"))
    p = _trimmed_platform()
    return flagged.select(*TASK_KEY, p.alias("platform"),
                          F.lit("Login failed").alias("return_status"),
                          F.concat(F.lit("Could not login to "), p).alias("log_message"))


def single_attempts(attempts: DataFrame) -> DataFrame:
    """One row per task key that received exactly one distinct capture.

    The least and greatest capture per key are partial aggregates, so a key
    redelivered many times costs one small state per task, and the key has a
    single distinct capture exactly when they are equal.
    """
    row = F.struct(*[F.col(c) for c in _ATTEMPT_FIELDS])
    per_key = attempts.groupBy(*TASK_KEY).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return (per_key.filter(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(*TASK_KEY, *[F.col(f"_lo.{c}").alias(c) for c in _ATTEMPT_FIELDS]))


def conflicting_attempts(attempts: DataFrame) -> DataFrame:
    """Task keys with two or more distinct captures, with copy counts and time range."""
    per_copy = attempts.groupBy(*ATTEMPT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_copy.groupBy(*TASK_KEY).agg(
        F.count(F.lit(1)).alias("distinct_attempts"), F.sum("_copies").alias("copies"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"))
    return per_key.filter(F.col("distinct_attempts") >= 2)


def extract_return_ids(attempts: DataFrame) -> DataFrame:
    return attempts.select(*TASK_KEY, "captured_at",
                           extract.return_id(F.col("confirmation_text")).alias("return_id"))


def _refund_parts(text: Column) -> tuple[Column, Column, Column]:
    raw = extract.refund_raw(text)
    amount = extract.refund_amount(raw)
    return raw, amount, raw.isNotNull() & amount.isNull()


def extract_refund_amounts(attempts: DataFrame) -> DataFrame:
    raw, amount, failed = _refund_parts(F.col("confirmation_text"))
    return attempts.select(*TASK_KEY, "captured_at", raw.alias("raw"),
                           amount.alias("refund_amount"), failed.alias("parse_failed"))


def attempt_success_phrases(attempts: DataFrame, phrases=extract.SUCCESS_PHRASES) -> DataFrame:
    return attempts.select(*TASK_KEY, "captured_at",
                           extract.has_success_phrase(F.col("confirmation_text"), phrases)
                           .alias("has_success_phrase"))


def attempt_outcome(phrases=extract.SUCCESS_PHRASES) -> Column:
    """Rules 6 to 10 over a task row joined to its single capture."""
    text = F.col("confirmation_text")
    rid = extract.return_id(text)
    _, amt, failed = _refund_parts(text)
    order_id = F.col("order_id")
    found = F.coalesce(F.col("order_page_text").contains(order_id), F.lit(False))
    offered = F.coalesce(F.col("return_offered"), F.lit(False))
    refund = F.when(amt.isNull() | (amt == 0), F.col("amount")).otherwise(amt)
    return (F.when(F.col("error").isNotNull(),
                   _outcome(False, None, "Failed", None, F.concat(F.lit("Error: "), F.col("error"))))
            .when(~found, _outcome(False, None, "Order Not Found", None,
                                   F.concat(F.lit("Could not find order "), order_id, F.lit(" on "),
                                            _trimmed_platform())))
            .when(~offered, _outcome(False, None, "Support Needed", None, NO_RETURN_BUTTON))
            .when(extract.has_success_phrase(text, phrases) & ~failed,
                  _outcome(True, rid, "Return Placed", refund,
                           F.concat(F.lit("Return successfully initiated for order "), order_id)))
            .otherwise(_outcome(False, rid, "Needs human review", amt, UNVERIFIED)))


def _flatten(df: DataFrame, col: str = "_out") -> DataFrame:
    return df.filter(F.col(col).isNotNull()).select(
        *TASK_KEY, *[F.col(f"{col}.{c}").alias(c) for c in OUTCOME_COLUMNS if c not in TASK_KEY])


def classify_attempts(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Outcome of each task's single distinct capture (rules 6 to 10)."""
    joined = tasks.join(single_attempts(attempts), TASK_KEY, "inner")
    return _flatten(joined.withColumn("_out", attempt_outcome()))


def decide(tasks: DataFrame, attempts: DataFrame, failures: DataFrame,
           supported=SUPPORTED_PLATFORMS) -> DataFrame:
    """Tasks with an ``_out`` struct (NULL when the task awaits an attempt).

    One left join to the session failures and one to the single captures;
    rules are one ordered ``when`` chain.
    """
    p = _trimmed_platform()
    prior = _prior()
    flagged = with_session_flag(tasks, failures)
    joined = flagged.join(single_attempts(attempts), TASK_KEY, "left")
    has_attempt = F.col("captured_at").isNotNull()
    support_log = F.when(F.coalesce(F.col("log"), F.lit("")) != F.lit(""), F.col("log")) \
        .otherwise(F.lit("Manual support needed"))
    out = (F.when(~F.lower(p).isin(list(supported)),
                  _outcome(False, None, "Platform not supported", None,
                           F.concat(F.lit("Platform '"), p, F.lit("' automation not implemented"))))
           .when(F.col("_login_failed"),
                 _outcome(False, None, "Login failed", None, F.concat(F.lit("Could not login to "), p)))
           .when(prior.contains("cancelled"),
                 _outcome(True, F.col("refund_id"), "Already Cancelled & Refunded",
                          F.col("refund_amount"),
                          F.concat(F.lit("Skipped: "), F.coalesce(F.col("return_status"), F.lit("")))))
           .when(prior.contains("not yet delivered"),
                 _outcome(False, None, "Not yet delivered", None, "Order not yet delivered"))
           .when(prior.contains("support"),
                 _outcome(False, None, "Support Needed", None, support_log))
           .when(has_attempt, attempt_outcome()))
    return joined.withColumn("_out", out)


def outcome_rows(decided: DataFrame) -> DataFrame:
    """The outcome rows of ``decide``'s output."""
    return _flatten(decided)


def awaiting_rows(decided: DataFrame) -> DataFrame:
    """Tasks of ``decide``'s output left pending for lack of a usable capture."""
    return decided.filter(F.col("_out").isNull()).select(*TASK_KEY, "order_id", "platform")


def process_returns(tasks: DataFrame, attempts: DataFrame, failures: DataFrame,
                    supported=SUPPORTED_PLATFORMS, order_id: str | None = None) -> DataFrame:
    """One outcome row per task that has one."""
    if order_id:
        tasks = tasks.filter(F.col("order_id") == F.lit(order_id))
    return outcome_rows(decide(tasks, attempts, failures, supported))


def awaiting_attempt(tasks: DataFrame, attempts: DataFrame, failures: DataFrame,
                     supported=SUPPORTED_PLATFORMS) -> DataFrame:
    """Tasks left pending because no usable capture exists (none, or conflicting)."""
    return awaiting_rows(decide(tasks, attempts, failures, supported))


def preview_run(tasks: DataFrame, supported=SUPPORTED_PLATFORMS) -> DataFrame:
    """What a run would do with routing and triage only; nothing is attempted."""
    p = _trimmed_platform()
    prior = _prior()
    blank_prior = F.coalesce(F.col("return_status"), F.lit("")) == F.lit("")
    would = F.concat(F.lit("[DRY RUN] Would navigate to "), p, F.lit(" and initiate return"),
                     F.when(blank_prior, F.concat(F.lit(" for order "), F.col("order_id")))
                     .otherwise(F.lit("")))
    out = (F.when(~F.lower(p).isin(list(supported)),
                  _outcome(False, None, "Platform not supported", None,
                           F.concat(F.lit("Platform '"), p, F.lit("' automation not implemented"))))
           .when(prior.contains("cancelled"),
                 _outcome(True, F.col("refund_id"), "Already Cancelled & Refunded",
                          F.col("refund_amount"), "[DRY RUN] Skipped — already cancelled"))
           .when(prior.contains("not yet delivered"),
                 _outcome(False, None, "Not yet delivered", None,
                          "[DRY RUN] Cannot return — not yet delivered"))
           .when(prior.contains("support"),
                 _outcome(False, None, "Support Needed", None,
                          F.concat(F.lit("[DRY RUN] Needs manual support: "),
                                   F.coalesce(F.col("log"), F.lit("None")))))
           .otherwise(_outcome(False, None, "Simulated — Would initiate return", None, would)))
    return _flatten(tasks.withColumn("_out", out))
