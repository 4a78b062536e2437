"""Test suite for the library. All names, documents, phone numbers and addresses are synthetic."""
