"""General DataFrame operators: series changes, joins, record versions, panel
checks and regressions.  None of them knows about insurance codes."""
