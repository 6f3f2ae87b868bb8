"""Query plans: extracts, terminology, clinical loads, the whole pipeline and reports."""
