"""Reusable DataFrame operators: relational helpers, change application, sketches and graph walks."""
