"""Account batches: sign-ups and logins against the accounts table.

The sign-up form trims input, checks the e-mail syntax and the display name,
rejects e-mails that already belong to an account and, through the unique
key, keeps only the first post for an e-mail.  Login attempts are matched to
accounts by e-mail and successful ones advance ``last_login``.  E-mails are
compared with the warehouse collation (compatibility decomposition, marks
removed, case folded); the collation key is a column computed once per row
and joined on, so the matching is an ordinary equi-join.

"First" is decided by aggregation (the smallest ``(submitted_at,
signup_id)`` per e-mail key), which combines map-side, so a single e-mail
posted a huge number of times never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.functions.text import (
    MAX_NAME_CHARS,
    collation_key,
    display_label,
    email_is_valid,
    form_trim,
)
from salesdeck.operators.numbering import number_in_order
from salesdeck.plans.loading import reasons_array

RUN_CHUNK = 100_000

USER_COLUMNS = ["id", "email", "display_name", "last_login", "created_at"]


def normalize_signups(signups: DataFrame, keep=()) -> DataFrame:
    """One row per signup_id with e-mail and display name trimmed the way the
    form does (null becomes '').  ``keep`` names extra columns to carry along."""
    return _trimmed(signups.distinct(), keep)


def _trimmed(posts: DataFrame, keep=()) -> DataFrame:
    return posts.select(
        "signup_id",
        "submitted_at",
        form_trim(F.coalesce(F.col("email"), F.lit(""))).alias("email"),
        form_trim(F.coalesce(F.col("display_name"), F.lit(""))).alias("display_name"),
        *keep,
    )


def signup_reasons(normalized: DataFrame) -> DataFrame:
    """Normalised sign-ups with ``reasons``: every broken form rule, in order."""
    name = F.col("display_name")
    return normalized.withColumn("reasons", reasons_array([
        (~email_is_valid("email"), "email_invalid"),
        (name == "", "name_missing"),
        (F.char_length(name) > MAX_NAME_CHARS, "name_too_long"),
    ]))


def validate_signups(signups: DataFrame) -> DataFrame:
    checked = signup_reasons(normalize_signups(signups))
    return checked.select("signup_id", "reasons", (F.size("reasons") == 0).alias("valid"))


def keyed_users(users: DataFrame) -> DataFrame:
    """Accounts with the collation key of their e-mail."""
    return users.withColumn("_ck", collation_key(F.col("email")))


def _with_key(df: DataFrame) -> DataFrame:
    """Add the e-mail's collation key; '' and null e-mails get no key."""
    email = F.col("email")
    return df.withColumn("_ck", F.when(email != "", collation_key(email)))


def judged_posts(posts: DataFrame, keep=()) -> DataFrame:
    """Each post, copies too, as ``normalize_signups`` has it, with ``reasons`` and
    the collation key ``_ck`` of its e-mail.  No row needs another one, so ``posts``
    may be a stream."""
    return _with_key(signup_reasons(_trimmed(posts, keep)))


def taken_pairs(keyed_signups: DataFrame, keyed_accounts: DataFrame) -> DataFrame:
    """(signup_id, user_id) for each account whose e-mail equals the sign-up's."""
    return keyed_signups.where(F.col("_ck").isNotNull()).select("signup_id", "_ck").join(
        keyed_accounts.select(F.col("id").alias("user_id"), "_ck"), "_ck").drop("_ck")


def taken_emails(signups: DataFrame, users: DataFrame) -> DataFrame:
    return taken_pairs(_with_key(normalize_signups(signups)), keyed_users(users))


# Order in which posts count as earlier: submission time, then arrival number.
POST_ORDER = ("submitted_at", "signup_id")


def _first_per_email(candidates: DataFrame, order=POST_ORDER) -> DataFrame:
    """The earliest candidate per e-mail key in ``order``."""
    rest = [c for c in ("submitted_at", "signup_id", "email", "display_name") if c not in order]
    first = candidates.groupBy("_ck").agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return first.select("_first.*", "_ck")


def classify_signups(signups: DataFrame, users: DataFrame | None, order=POST_ORDER,
                     account_keys: DataFrame | None = None) -> DataFrame:
    """Every normalised post with reasons, ``taken`` and ``outcome``:
    'invalid', 'taken', 'repeated' or 'accepted' (first that applies);
    ``order`` decides which post for an e-mail is first.  ``account_keys``
    (``id``, ``_ck``) may be given instead of ``users`` when the accounts'
    collation keys are already computed."""
    extra = [c for c in order if c not in POST_ORDER]
    checked = _with_key(signup_reasons(normalize_signups(signups, extra)))
    accounts = account_keys if account_keys is not None else keyed_users(users)
    taken_ids = taken_pairs(checked, accounts).select("signup_id").distinct().withColumn(
        "taken", F.lit(True))
    marked = checked.join(taken_ids, "signup_id", "left").fillna(False, subset=["taken"])
    valid = F.size("reasons") == 0
    candidates = marked.where(valid & ~F.col("taken"))
    winners = _first_per_email(candidates, order).select("signup_id", F.lit(True).alias("first"))
    outcome = (F.when(~valid, "invalid").when(F.col("taken"), "taken")
               .when(F.col("first").isNull(), "repeated").otherwise("accepted"))
    return marked.join(winners, "signup_id", "left").withColumn("outcome", outcome).drop("first")


def first_signup_wins_in(signups: DataFrame, users: DataFrame, order=POST_ORDER) -> DataFrame:
    """Valid sign-ups for free e-mails, the earliest post per e-mail in ``order``."""
    return classify_signups(signups, users, order).where(F.col("outcome") == "accepted").select(
        "signup_id", "submitted_at", "email", "display_name")


def first_signup_wins(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Valid sign-ups for free e-mails, the earliest post per e-mail only."""
    return first_signup_wins_in(signups, users)


def signup_outcomes(signups: DataFrame, users: DataFrame) -> DataFrame:
    return classify_signups(signups, users).select("signup_id", "outcome")


def new_users(accepted: DataFrame, users: DataFrame, order=POST_ORDER, keep=()) -> DataFrame:
    """Accepted posts as account rows numbered from max(users.id) + 1 in
    ``order``; created_at is the post time.  ``keep`` names extra columns of
    ``accepted`` to carry along."""
    base = users.agg(F.max("id")).first()[0] or 0
    numbered = number_in_order(accepted, list(order), base + 1, "id")
    return numbered.select(
        "id", "email", "display_name",
        F.lit(None).cast("timestamp_ntz").alias("last_login"),
        F.col("submitted_at").alias("created_at"), *keep)


def register_signups(signups: DataFrame, users: DataFrame) -> DataFrame:
    """The account rows a sign-up batch appends."""
    return new_users(first_signup_wins(signups, users), users)


def display_labels(users: DataFrame) -> DataFrame:
    return users.select("id", display_label("display_name", "email").alias("label"))


def _with_account(df: DataFrame, users: DataFrame) -> DataFrame:
    """The rows whose ``email`` names an account, with its ``user_id``.

    Should two accounts share a collation key, the smaller id is used, so an
    e-mail never names two accounts."""
    accounts = keyed_users(users).groupBy("_ck").agg(F.min("id").alias("user_id"))
    return _with_key(df).join(accounts, "_ck").drop("_ck")


def resolve_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    """One row per login_id with the matching account id (null when none).
    Accounts are looked up once for each distinct e-mail."""
    attempts = logins.distinct().withColumn("email", form_trim(F.col("email")))
    named = _with_account(attempts.select("email").distinct(), users)
    return attempts.join(named, "email", "left").select("login_id", "attempted_at", "succeeded", "user_id")


def latest_success(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Latest successful attempt per account.  Attempts are reduced to one per
    e-mail before the accounts are looked up, however many an address has."""
    latest = logins.where("succeeded").groupBy(form_trim(F.col("email")).alias("email")).agg(
        F.max("attempted_at").alias("_latest"))
    return _with_account(latest, users).groupBy("user_id").agg(F.max("_latest").alias("_latest"))


def last_login_update(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Accounts whose last_login moves forward, with old and new value."""
    latest = latest_success(logins, users)
    joined = users.join(latest, users["id"] == latest["user_id"])
    moved = joined.where(F.col("last_login").isNull() | (F.col("_latest") > F.col("last_login")))
    return moved.select("id", F.col("last_login").alias("last_login_before"),
                        F.col("_latest").alias("last_login_after"))


def apply_logins(users: DataFrame, logins: DataFrame) -> DataFrame:
    """The accounts table after a login batch: last_login is the latest of the
    stored value and every matched successful attempt."""
    latest = latest_success(logins, users)
    joined = users.join(latest, users["id"] == latest["user_id"], "left")
    return joined.select(
        "id", "email", "display_name",
        F.greatest(F.col("last_login"), F.col("_latest")).alias("last_login"),
        "created_at")


def unmatched_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    return resolve_logins(logins, users).where(F.col("user_id").isNull())


def failed_login_runs(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Each account's failed attempts in a row, and the success that ended them.

    All attempts are numbered by account and time.  Failures with the same last success
    before them are one run, and the next success has that same one too.  The last
    success is looked up among ``RUN_CHUNK`` attempts at a time and carried over, so
    that an account with any number of attempts is spread over tasks."""
    attempts = resolve_logins(logins, users).where("user_id is not null")
    placed = number_in_order(attempts, ["user_id", "attempted_at", "login_id"], 0, "_at").withColumn("_chunk", F.expr(f"_at div {RUN_CHUNK}"))
    success = F.max(F.when(F.col("succeeded"), F.col("_at")))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("_chunk").agg(success.alias("_last")).select(  # a row per chunk
        "_chunk", F.max("_last").over(earlier(Window.orderBy("_chunk"))).alias("_carried"))
    last = F.coalesce(success.over(earlier(Window.partitionBy("_chunk").orderBy("_at"))), F.col("_carried"))
    failed = ~F.col("succeeded")
    runs = placed.join(carried, "_chunk").withColumn("_success", last).groupBy("user_id", "_success").agg(
        F.min(F.when(failed, F.struct("attempted_at", "login_id"))).alias("_first"),
        F.max(F.when(failed, F.col("attempted_at"))).alias("last_failed_at"), F.count_if(failed).alias("attempts"),
        F.max(F.when(F.col("succeeded"), F.col("attempted_at"))).alias("succeeded_at"))
    return runs.where("attempts > 0").select(
        F.col("_first.login_id").alias("first_login_id"), "user_id", F.col("_first.attempted_at").alias("first_failed_at"),
        "last_failed_at", "attempts", "succeeded_at")


def upsert_users(users: DataFrame, signups: DataFrame, logins: DataFrame) -> DataFrame:
    """Accounts after registering a sign-up batch and then applying a login batch."""
    registered = users.select(*USER_COLUMNS).unionByName(register_signups(signups, users))
    return apply_logins(registered, logins)


# ---------------------------------------------------------------- equivalent SQL
# Form rules stated in DuckDB SQL over the raw tables (used by the tests).

VALIDATE_SIGNUPS_SQL = r"""
WITH posts AS (
  SELECT DISTINCT signup_id,
         trim(COALESCE(email, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS email,
         trim(COALESCE(display_name, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
           AS display_name
  FROM signups)
SELECT signup_id,
       list_filter([CASE WHEN NOT regexp_full_match(email,
                         '^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+$')
                         THEN 'email_invalid' END,
                    CASE WHEN display_name = '' THEN 'name_missing' END,
                    CASE WHEN length(display_name) > 100 THEN 'name_too_long' END],
                   lambda x: x IS NOT NULL) AS reasons,
       NOT (NOT regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+$')
            OR display_name = '' OR length(display_name) > 100) AS valid
FROM posts
"""

DISPLAY_LABELS_SQL = """
SELECT id, CASE WHEN display_name IS NULL OR display_name IN ('', '0') THEN email
                ELSE display_name END AS label
FROM users
"""
