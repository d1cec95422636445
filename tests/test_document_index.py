from decimal import Decimal as D

import pytest

from ledgerflow import schemas
from ledgerflow.plans import stores as PS
from ledgerflow.sources import document_index as X
from ledgerflow.sources.tables import load

from .compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_as_searching_whole_collections(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    assert_same(PS.index_documents(spark, root), duck(root), X.INDEXED_DOCUMENTS_SQL)


def test_search_opens_only_files_with_the_value(spark, sf, tmp_path):
    store, products = str(tmp_path / "products"), load(spark, sf).products
    X.add_documents(products, store, "product_brand", partitions=16)
    files = len(X.all_documents(spark, store).inputFiles())
    brand = products.groupBy("brand").count().orderBy("count", "brand").first().brand
    found = X.find_documents(spark, store, "product_brand", brand)
    assert files >= 8 and len(found.inputFiles()) <= 2
    assert sorted(found.collect()) == sorted(products.where(products.brand == brand).collect())


def test_documents_with_several_values_and_later_ones(spark, tmp_path):
    store = str(tmp_path / "invoices")
    item = lambda no, brand: (no, no, brand, "Saw", D(1), D(1), D(0), D(1))
    doc = lambda key, *brands: (key, None, (7, "Ana", None), [item(n, b) for n, b in enumerate(brands)], D(1), D(0), D(1))
    frame = lambda *rows: spark.createDataFrame(list(rows), schemas.DDL["invoice_docs"])
    X.add_documents(frame(doc(1, "Élan", "élan", "Élan"), doc(2, None), doc(3), doc(4, "Élan ")), store, "item_brand")
    ids = lambda brand: sorted(r.invoice_id for r in X.find_documents(spark, store, "item_brand", brand).collect())
    assert (ids("Élan"), ids("élan"), ids("Élan "), ids("Elan")) == ([1], [1], [4], [])
    later = frame(doc(5, "Élan", "New"))
    X.add_documents(later, store, "item_brand")
    assert (ids("Élan"), ids("New")) == ([1, 5], [5])
    assert X.find_documents(spark, store, "item_brand", "New").collect() == later.collect()


def test_names_need_both_parts(spark, tmp_path):
    store = str(tmp_path / "customers")
    people = [(1, "Ana", "Gil"), (2, "Ana", None), (3, "ana", "Gil"), (4, "Ana", "Gil")]
    docs = spark.createDataFrame([(*p, None, True, []) for p in people], schemas.DDL["customer_docs"])
    X.add_documents(docs, store, "customer_name")
    ids = lambda *name: sorted(r.customer_id for r in X.find_documents(spark, store, "customer_name", *name).collect())
    assert (ids("Ana", "Gil"), ids("Ana"), ids("Gil", "Ana")) == ([1, 4], [2], [])


def test_empty_collection(spark, tmp_path):
    store = str(tmp_path / "products")
    X.add_documents(spark.createDataFrame([], schemas.DDL["products"]), store, "product_brand")
    assert X.find_documents(spark, store, "product_brand", "Any").count() == 0
