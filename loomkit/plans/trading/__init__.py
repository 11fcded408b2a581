"""Price-bar trading jobs: cleaning, scaling, window samples, indicators and
buy / hold / sell actions in batch and streaming."""
