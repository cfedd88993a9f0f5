"""Log compaction of a topic's messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.arrival import version_order
from tillbook.operators.ranking import latest_per_key


def compact_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per key with a count of the messages it replaced, plus all messages with a null key.

    A null value is a tombstone: it supersedes earlier messages for its key and is then dropped.
    """
    keyed = messages.filter("msg_key IS NOT NULL")
    keyed = latest_per_key(
        keyed, ["msg_key"], version_order(messages), n_replaced=F.count("*") - 1
    )
    keyless = messages.filter("msg_key IS NULL").selectExpr("*", "0L AS n_replaced")
    return keyless.unionByName(keyed).filter("msg_value IS NOT NULL")
