"""Streaming account jobs: last login from a login stream and registration
from a sign-up stream."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from salesdeck.functions.text import collation_key, form_trim
from salesdeck.plans import accounts
from salesdeck.sources.releases import current_release, publish, read_released, write_parts
from salesdeck.sources.sinks import hadoop_files, materialize, staged
from salesdeck.sources.tables import USERS
from salesdeck.streaming.source import read_log, start_stream, write_version


# Order in which streamed posts count as earlier.
ARRIVAL = ("arrival",)

# Columns of the logs, for ``read_log``.
LOGIN_COLUMNS = "user_id bigint, latest_login timestamp_ntz"
ADDED_COLUMNS = ("id bigint, email string, display_name string, last_login timestamp_ntz, "
                 "created_at timestamp_ntz, email_key string, signup_id bigint")
REJECTED_COLUMNS = ("signup_id bigint, submitted_at timestamp_ntz, email string, display_name string, "
                    "reasons array<string>, taken boolean, outcome string")


#: Parts of the accounts table, by a hash of the id.  A micro-batch writes those anew
#: in which an account logged in.
ACCOUNT_PARTS = 64


def _part(ident: str) -> Column:
    return F.pmod(F.xxhash64(ident), F.lit(ACCOUNT_PARTS)).cast("string")


class CurrentAccounts:
    """The accounts table of a warehouse folder, kept current by one stream.

    Files that the stream itself wrote and replaced are removed one micro-batch
    later, when nobody starts to read them any more."""

    def __init__(self, users: DataFrame, path: str) -> None:
        self.spark, self.path, self.replaced = users.sparkSession, path, []
        self.written: set[str] = set()
        if "users" not in current_release(self.spark, path):
            publish(self.spark, path, {"users": write_parts(users.repartition(_part("id")), path, "users", _part("id"))})

    def advance(self, moved: DataFrame) -> None:
        """Apply later logins (user_id, latest_login).  A repeated batch changes nothing."""
        touched = [r[0] for r in moved.select(_part("user_id")).distinct().collect()]  # ACCOUNT_PARTS at most
        if not touched:
            return
        before = current_release(self.spark, self.path)["users"]
        accounts_now = accounts_after_logins(read_released(self.spark, self.path, "users", USERS, touched), moved)
        new = write_parts(accounts_now.repartition(_part("id")), self.path, "users", _part("id"))
        publish(self.spark, self.path, parts={"users": new})
        for folder in self.replaced:
            files, place = hadoop_files(self.spark, f"{self.path}/{folder}")
            files.delete(place, True)
        self.replaced = [folder for part in new for folder in before.get(part, []) if folder in self.written]
        self.written |= {folder for folders in new.values() for folder in folders}


def last_login_stream(logins: DataFrame, users: DataFrame, updates_path: str, checkpoint: str,
                      available_now: bool = True, tables: str | None = None) -> StreamingQuery:
    """Keep the latest successful attempt per account.

    Attempts are matched to the fixed accounts table (stream-static join on
    the e-mail's collation key) and folded into a streaming ``max`` per
    account, so arrival order and late rows do not matter and copies change
    nothing.  Each micro-batch appends the accounts whose maximum moved
    (update mode) to a log; ``accounts_after_logins`` applies the log.  With
    ``tables``, the accounts table in that folder is written in every micro-batch."""
    attempts = logins.where(F.col("succeeded")).withColumn("email", form_trim(F.col("email")))
    keyed = attempts.where(F.col("email").isNotNull() & (F.col("email") != "")).withColumn(
        "_ck", collation_key(F.col("email")))
    # keyed once and written to the shared folder: the static side of a
    # stream-static join is otherwise evaluated again for every micro-batch
    owners = materialize(accounts.keyed_users(users).groupBy("_ck").agg(F.min("id").alias("user_id")),
                         "login-owners")
    latest = (keyed.join(owners, "_ck").groupBy("user_id")
              .agg(F.max("attempted_at").alias("latest_login")))

    current = CurrentAccounts(users, tables) if tables else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, updates_path, batch_id)
        if current:
            log = read_log(batch.sparkSession, updates_path, LOGIN_COLUMNS)
            current.advance(log.where(F.col("batch_id") == batch_id))

    return start_stream(latest, handle, checkpoint, "update", available_now)


def accounts_after_logins(users: DataFrame, updates: DataFrame) -> DataFrame:
    """The accounts table with last_login advanced by the update log."""
    latest = updates.groupBy("user_id").agg(F.max("latest_login").alias("_latest"))
    joined = users.join(latest, users["id"] == latest["user_id"], "left")
    return joined.select("id", "email", "display_name",
                         F.greatest(F.col("last_login"), F.col("_latest")).alias("last_login"),
                         "created_at")


def with_arrival(signups: DataFrame) -> DataFrame:
    """Posts read from files, with ``arrival``: their place in stored row order,
    by the file's time and name and the row in it."""
    return signups.select("*", F.struct(
        "_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index").alias("arrival"))


class FirstPostPerEmail(StatefulProcessor):
    """Gives every post of an e-mail its outcome, once.

    The state of an e-mail is whether an account has it, and which posts were
    handled; so a post is judged without a look at what earlier micro-batches wrote."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.owned = handle.getValueState("owned", "owned boolean")
        self.handled = handle.getMapState("handled", "signup_id bigint", "handled boolean")

    def handleInitialState(self, key: tuple, initialState: Row, timerValues: TimerValues) -> None:
        self.owned.update((True,))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        place = lambda row: tuple(row.arrival.values())
        posts: dict[int, Row] = {}
        for row in rows:  # of the copies of a post, the first counts
            if row.signup_id not in posts or place(row) < place(posts[row.signup_id]):
                posts[row.signup_id] = row
        new = [row for ident, row in posts.items() if not self.handled.containsKey((ident,))]
        taken = self.owned.exists()
        winner = None if taken else min((row for row in new if not len(row.reasons)), key=place, default=None)
        for row in new:
            self.handled.updateValue((row.signup_id,), (True,))
            outcome = "invalid" if len(row.reasons) else "taken" if taken else "accepted" if row is winner else "repeated"
            yield Row(**{**row.asDict(), "taken": taken, "outcome": outcome})
        if winner:
            self.owned.update((True,))

    def close(self) -> None:
        pass


def signups_stream(signups: DataFrame, users: DataFrame, added_path: str, rejected_path: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Register sign-ups as they arrive, in stored row order.

    The first valid post for an e-mail that no account has wins; the stream's state
    starts from the e-mails of ``users`` and keeps those registered since.  Ids
    continue from the largest so far, which each micro-batch leaves to the next in
    ``<added_path>_last_id``.  A replayed micro-batch gives what it gave before."""
    spark = signups.sparkSession
    base_id = users.agg(F.max("id")).first()[0] or 0
    last_ids = f"{added_path}_last_id"
    # posts without an e-mail have no key in common: each is a group of its own
    alone = F.when(F.col("_ck").isNull(), F.col("signup_id")).alias("_alone")
    posts = accounts.judged_posts(with_arrival(signups), ARRIVAL).select("*", alone)
    owned = accounts.keyed_users(users).select("_ck").distinct().withColumn("_alone", F.lit(None).cast("bigint"))
    outcomes = StructType([*posts.schema.fields, StructField("taken", BooleanType()), StructField("outcome", StringType())])
    judged = posts.groupBy("_ck", "_alone").transformWithState(
        FirstPostPerEmail(), outcomes, "Append", "None", owned.groupBy("_ck", "_alone"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = spark.read.schema("id bigint").parquet(f"{last_ids}/batch_id={batch_id - 1}").first()[0] if batch_id else base_id
        with staged(batch, "posts") as classified:
            winners = classified.where("outcome = 'accepted'").withColumnRenamed("_ck", "email_key")
            write_version(accounts.new_users(winners, spark.range(last, last + 1), ARRIVAL, keep=["email_key", "signup_id"]),
                          added_path, batch_id)
            write_version(classified.where("outcome <> 'accepted'").select(
                "signup_id", "submitted_at", "email", "display_name", "reasons", "taken", "outcome"),
                rejected_path, batch_id)
            write_version(winners.agg((F.count(F.lit(1)) + last).alias("id")), last_ids, batch_id)

    return start_stream(judged, handle, checkpoint, "append", available_now)
