"""Sources and sinks: named tables, the job manifest, monthly feeds, the lake."""
