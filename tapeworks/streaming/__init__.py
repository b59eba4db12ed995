"""The trading desk's streaming pipelines: functions that build restartable jobs from streams."""
