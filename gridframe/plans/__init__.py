"""Plans that compose the operators into lazily evaluated views of a study's model and its dispatch schedule."""
