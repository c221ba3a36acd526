"""Analyst-facing reports: cycle metrics, queues, exports, drill-downs and estimates."""
