"""Monthly ambulatory reports for procedures, clinic visits and urgent care."""
