"""Models trained on crime reports for risk scoring, forecasting, placement and segmentation."""
