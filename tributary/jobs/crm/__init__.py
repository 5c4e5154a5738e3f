"""CRM sources: a CDC feed of deals, contact records, and modules defined by a field catalog."""
