"""Publishing orders to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordersieve.operators.wire import encode_orders
from ordersieve.sources.topics import Topic


def publish_orders(
    orders: DataFrame, topic: Topic, checkpoint_dir: str | None = None
) -> StreamingQuery | None:
    """Publish one JSON message per order, whether or not it is valid.

    A batch DataFrame is published immediately. A streaming DataFrame requires a `checkpoint_dir`
    and is published by the returned query.
    """
    messages = encode_orders(orders)
    if not orders.isStreaming:
        topic.publish(messages)
        return None
    if checkpoint_dir is None:
        raise ValueError("publishing a stream needs a checkpoint_dir")
    return topic.publisher(messages, checkpoint_dir).start()
