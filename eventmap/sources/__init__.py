"""Sources and sinks: daily export files, the feature store and topics."""
