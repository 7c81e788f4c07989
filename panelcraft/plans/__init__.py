"""Health-insurance coverage analyses composed from the general operators."""
