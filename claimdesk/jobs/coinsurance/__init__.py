"""Co-insurance jobs: how each transaction is split between the insurer and other companies."""
