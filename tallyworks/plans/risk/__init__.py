"""Late-delivery risk: training, scoring, triage and explanations."""
