"""Readers and writers for raw deliveries and the stored event tables."""
