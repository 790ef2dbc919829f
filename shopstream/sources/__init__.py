"""Sources and sinks: table reads, topic-shaped outputs, JSON codecs."""
