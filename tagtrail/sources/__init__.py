"""Sources and sinks: the scan topic, the airport feed and the stored tables."""
