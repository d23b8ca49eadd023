"""Live feed processing. Each message is a full-row upsert of a reading and may be redelivered."""

from pyspark.sql import DataFrame

from hydroprofile.operators.cleaning import clean
from hydroprofile.operators.membership import IdSet
from hydroprofile.schema import ID, MESSAGE_ID, SENT_AT


def new_messages(
    feed: DataFrame, archive: DataFrame, finite: bool = False
) -> DataFrame:
    """Return the clean, deduplicated messages for readings that are not in the archive.

    The archive is first filtered to the ids in the feed, so it is not shuffled for a small feed.
    Messages are deduplicated before the anti join, so repeated deliveries do not create a hot key.
    """
    archived_ids = IdSet.of(feed).also_in(archive)
    messages = clean(feed, (MESSAGE_ID, ID, SENT_AT), finite).dropDuplicates(
        [MESSAGE_ID]
    )
    return archived_ids.others(messages)
