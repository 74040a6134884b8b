"""Jobs for the provider-network desk, which validates healthcare provider bills before payment."""
