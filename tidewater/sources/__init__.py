"""Sources: stored tables read as batches or replayed as streams, the log
(Kafka-layout) source, the socket source and the collector source."""
