"""Maintenance jobs for the small filing sheets that list the people acting for each client."""
